"""Removal of lines that repeat, exactly or nearly, across documents.

Lines are normalised to lists of words.  A line's blocks are the SimHashes of a
few of its short windows of words, chosen by the words themselves.  An edit
spoils the windows around it only, so of two similar lines some windows agree
and the lines meet in a block.  Lines that meet are verified by their edit
similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.operators.components import component_labels
from aerograph.plans import bounded_broadcast, materialise

_BROADCAST_ROWS = 1_000_000
BLOCKS = 6
LONG_LIST = 40
WHITE = r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
UNSPACED = (r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}")
# The look-ahead spares most letters the two long classes.
APART = rf"(?=[\x{{85}}-\x{{A0}}\x{{E00}}-\x{{3FFFF}}])(?:[{WHITE}]|([{UNSPACED}]))"
LETTERS = "".join(map(chr, range(0x4E00, 0x5E00)))


def _words(line: Column) -> Column:
    """Lower-cased words; in scripts without spaces between words, characters."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(line), APART, " $1 "), r"[\x01-\x20]+"), "")


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    return lines.select("id", "pos", F.transform(_words(F.col("line")), lambda w: F.xxhash64(w)).alias("hashes"))


def window_fingerprint(words: list[Column]) -> Column:
    """SimHash of three or four hashed words: the bits that more than half of them have."""
    a, b, c, *more = words
    if not more:
        return a.bitwiseAND(b.bitwiseOR(c)).bitwiseOR(b.bitwiseAND(c))
    d = more[0]
    return a.bitwiseAND(b).bitwiseAND(c.bitwiseOR(d)).bitwiseOR(c.bitwiseAND(d).bitwiseAND(a.bitwiseOR(b)))


def line_blocks(hashes: Column) -> Column:
    """Blocks of a line, given the hashes of its words.

    The words with the smallest hashes open the windows, so similar lines
    choose the same ones.  Windows have three words in lines of up to eleven
    and four in lines of ten or more; those in between have both, so that they
    meet either kind.  Lines of fewer than four words have none: one edit is
    too much for them.
    """
    place = (1 << 20) - 1

    def blocks(length: int) -> Column:
        opening = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0))),
                              lambda h, k: h.bitwiseAND(F.lit(~place)).bitwiseOR(k.cast("long")))
        return F.transform(F.slice(F.sort_array(opening), 1, BLOCKS), lambda h: F.xxhash64(
            F.lit(length), window_fingerprint([F.get(hashes, h.bitwiseAND(F.lit(place)).cast("int") + i) for i in range(length)])))

    n = F.size(hashes)
    return F.when(n < 4, F.array().cast("array<long>")).when(n < 10, blocks(3)).when(
        n < 12, F.concat(blocks(3), blocks(4))).otherwise(blocks(4))


def _spelling(hashes: Column) -> Column:
    """A text with one character for each word, so that edits of whole words can be counted.

    Words are dealt over 4,096 characters by their hash.
    """
    letters = F.split(F.lit(LETTERS), "")
    return F.array_join(F.transform(hashes, lambda h: F.get(letters, h.bitwiseAND(F.lit(4095)).cast("int"))), "")


def _mask(hashes: Column) -> Column:
    """64 bits that tell which words a line may have; an edit of a word changes at most two of them."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))))


def _lists(entries: DataFrame) -> DataFrame:
    """``entries`` (``block, line, words, mask``) that are not alone in their block, with its size and its first line."""
    # Mixed with the block, lines are in another order in each list, so their lists have different first lines.
    first = F.min(F.col("line").bitwiseXOR(F.col("block"))).bitwiseXOR(F.col("block")).alias("first")
    lists = materialise(entries.groupBy("block").agg(F.count(F.lit(1)).alias("n"), first).where("n > 1"), "line-lists")
    return materialise(entries.join(bounded_broadcast(lists, _BROADCAST_ROWS), "block"), "list-members")


def _rare_words(long: DataFrame, similarity: float) -> DataFrame:
    """Deal the members of long lists anew by their rarest words: ``line, words, mask, block``.

    Two lines with few enough edits share all but a few words.  So they also
    share one of their rarest, if each takes one more of them than it may have
    edits.
    """
    letter = F.explode(F.array_remove(F.split("spelling", ""), "")).alias("letter")
    counts = long.select(letter).groupBy("letter").agg(F.count(F.lit(1)).alias("n"))
    # One row with at most 4,096 entries.
    known = counts.agg(F.map_from_entries(F.collect_list(F.struct("letter", "n"))).alias("known"))
    common = materialise(known.select(F.transform(F.split(F.lit(LETTERS), ""), lambda c: F.coalesce(
        F.try_element_at("known", c), F.lit(0))).alias("common")), "word-counts")
    ordered = F.sort_array(F.transform(F.array_remove(F.split("spelling", ""), ""), lambda c: F.struct(
        F.get("common", F.ascii(c) - ord(LETTERS[0])).alias("n"), c.alias("letter"))))
    rarest = F.slice(ordered, 1, F.floor(F.col("words") * (1 - similarity) + 1e-9).cast("int") + 1)
    return long.crossJoin(F.broadcast(common)).select(
        "line", "words", "mask", "block", F.explode(F.array_distinct(rarest["letter"])).alias("letter")).select(
        "line", "words", "mask", F.xxhash64("block", "letter").alias("block"))


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` whose edit similarity reaches ``similarity``."""
    pairs = materialise(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    spelt = lines.select("line", "spelling").join(bounded_broadcast(met, _BROADCAST_ROWS), "line").dropDuplicates(["line"])
    spelt = materialise(spelt, "spellings")
    allowed = F.floor(F.greatest(F.length("x"), F.length("y")) * (1 - similarity) + 1e-9).cast("int")
    return pairs.join(spelt.toDF("a", "x"), "a").join(spelt.toDF("b", "y"), "b").withColumn("allowed", allowed).where(
        F.expr("levenshtein(x, y, allowed) >= 0")).select("a", "b")


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` that link all lines which share a block and whose edit similarity reaches ``similarity``.

    ``lines`` has ``line, words, mask, blocks, spelling``.  All lines of a short list
    meet each other.  In a long one each meets the first, and the list is dealt
    anew by the rarest words of its lines.  In the lists that are still long,
    lines meet unless the pairs found so far link them already.  So no link is
    lost, and a large group of similar lines costs few comparisons.
    """
    # What two lines must have in common to be similar, told without their words.
    edits = F.greatest("m", "n") * (1 - similarity) + 1e-9
    fits = (F.col("a") < F.col("b")) & (F.abs(F.col("m") - F.col("n")) <= edits) & (
        F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= 2 * F.floor(edits))

    def pairs(members: DataFrame) -> DataFrame:
        short = members.where(F.col("n") <= LONG_LIST).select("block", "line", "words", "mask")
        return members.where((F.col("n") > LONG_LIST) & (F.col("line") != F.col("first"))).select(
            F.col("first").alias("a"), F.col("line").alias("b")).unionByName(
            short.toDF("block", "a", "m", "x").join(short.toDF("block", "b", "n", "y"), "block").where(fits).select("a", "b"))

    once = _lists(lines.select("line", "words", "mask", F.explode(F.array_distinct("blocks")).alias("block")))
    long = once.where(F.col("n") > LONG_LIST).select("block", "line", "words", "mask").join(lines.select("line", "spelling"), "line")
    twice = _lists(_rare_words(long, similarity).distinct())
    found = materialise(_similar(pairs(once).unionByName(pairs(twice)), lines, similarity), "similar-lines")
    rest = twice.where(F.col("n") > LONG_LIST).select("block", "line", "words", "mask")
    if rest.isEmpty():
        return found
    groups = component_labels(found).toDF("line", "component")
    rest = materialise(rest.join(groups, "line", "left").select(
        "block", "line", "words", "mask", F.coalesce("component", "line").alias("component")), "long-lists")
    apart = rest.toDF("block", "a", "m", "x", "g").join(rest.toDF("block", "b", "n", "y", "h"), "block").where(
        fits & (F.col("g") != F.col("h"))).select("a", "b")
    return found.unionByName(_similar(apart, lines, similarity))


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """``id, pos, kept`` of every line that has copies or near copies.

    Copies have the same words, whatever their case and the white space
    between them.  Near copies are lines whose edit similarity (one minus
    the edited share of the longer line's words) reaches ``similarity``;
    nearly all of them meet in a block.  Of each connected group only the first occurrence, by id
    and position, is kept.
    """
    hashes = F.col("hashes")
    lines = materialise(_hashed_lines(docs, id_col, text_col).select(
        "id", "pos", F.when(F.size(hashes) > 0, F.xxhash64(hashes)).alias("line"), F.size(hashes).alias("words"),
        line_blocks(hashes).alias("blocks"), _spelling(hashes).alias("spelling"), _mask(hashes).alias("mask")), "lines").where(F.col("line").isNotNull())
    place = F.struct("id", "pos")
    distinct = materialise(lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")),
                           "distinct-lines")
    again = bounded_broadcast(distinct.where("n > 1").select("line", "first"), _BROADCAST_ROWS)
    once = lines.join(again, "line", "left").where(F.col("first").isNull() | (F.col("first") == place))
    labels = component_labels(similar_lines(once, similarity)).toDF("line", "component")
    grouped = distinct.join(labels, "line", "left").where(F.col("component").isNotNull() | (F.col("n") > 1)).select(
        "line", "first", F.coalesce("component", "line").alias("component"))
    kept = materialise(grouped.groupBy("component").agg(F.min("first").alias("kept_at")), "kept-lines")
    fate = materialise(grouped.join(bounded_broadcast(kept, _BROADCAST_ROWS), "component").select("line", "kept_at"),
                       "line-fates")
    return lines.join(bounded_broadcast(fate, _BROADCAST_ROWS), "line").select(
        "id", "pos", (F.col("kept_at") == place).alias("kept"))


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines at the sorted positions ``gone``; one pass over the gaps between them."""
    split = F.split(text, "\n")
    ends = F.concat(gone, F.array(F.size(split)))
    stays = F.flatten(F.transform(ends, lambda end, k: F.slice(
        split, F.coalesce(F.get(gone, k - 1), F.lit(-1)) + 2,
        end - F.coalesce(F.get(gone, k - 1), F.lit(-1)) - 1)))
    return F.array_join(stays, "\n")


def remove_duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """The documents with each group of equal or similar lines reduced to its first line.

    All columns of ``docs`` stay as they are but ``text_col``; ``n_removed``
    tells how many lines each document has lost, and replaces a column of that
    name.  Lines without words always stay.  A document may end up empty; none
    is dropped.  Null texts stay null.  Rows that repeat an id share their
    fate; an empty table gives an empty result.
    """
    doomed = duplicate_lines(docs, id_col, text_col, similarity).where(~F.col("kept")).groupBy("id").agg(
        F.sort_array(F.collect_set("pos")).alias("gone"))
    doomed = materialise(doomed, "removed-lines")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    text = F.col("row")[text_col]
    text = F.when(F.col("gone").isNull(), text).otherwise(without_lines(text, F.col("gone")))
    return rows.join(bounded_broadcast(doomed, _BROADCAST_ROWS), "id", "left").select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "n_removed"],
        F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_removed"))
