"""Rule-based document quality: repetition within a text and boilerplate across a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.line_dedup import without_lines
from aerograph.plans import bounded_broadcast, materialise

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more."""
    def covered(hashes: Column) -> Column:
        starts = F.filter(
            F.transform(hashes, lambda x, k: F.when(
                (x["h"] == F.get(hashes, k - 1)["h"]) | (x["h"] == F.get(hashes, k + 1)["h"]), x["at"])),
            lambda at: at.isNotNull(),
        )
        return _bind(F.sort_array(starts), lambda s: F.aggregate(
            s, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"),
                                     at.alias("last")),
            lambda acc: acc["n"],
        ))

    def runs(one: Column) -> Column:
        full = F.slice(one, 1, F.greatest(F.size(one) - (window - 1), F.lit(0)))
        return F.array_sort(F.transform(full, lambda h, k: F.struct(
            F.xxhash64(h, *[F.get(one, k + i) for i in range(1, window)]).alias("h"), k.alias("at"))))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _bind(runs(one), covered))


def _line_keys(text: Column) -> Column:
    """One hash per line that could be boilerplate, null for others.

    Such a line has a letter and at least four words or forty characters, so
    neither the braces of code nor short headings count.  Lines compare in
    lower case, with digits and white space as one space.
    """
    lines = F.split(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D0-9]+", " ")), "\n")
    return F.transform(lines, lambda line: F.when(line.rlike(r"\p{L}") & line.rlike(r"\S \S+ \S+ \S|\S.{38,}\S"),
                                                  F.xxhash64(F.trim(line))))


def _host(host_col: str) -> Column:
    return F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")


def _too_frequent(max_share: float, min_docs: int, max_docs: int) -> Column:
    """Whether ``n`` of a host's ``docs`` documents are too many for one line.

    They are above ``max_share`` of all, and ``min_docs`` at least, or above
    ``max_docs`` and the square root of ``docs``.
    """
    n, docs = F.col("n"), F.col("docs")
    return (n >= min_docs) & ((n > max_share * docs) | (n > F.greatest(F.lit(max_docs), F.sqrt(docs))))


def frequent_line_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                         max_share: float = 0.2, min_docs: int = 20, max_docs: int = 30) -> DataFrame:
    """``host, text_a, text_b, gone``: where lines stand that too many documents of a host share.

    Texts are named by two hashes.  A first count of rows, combined before the
    shuffle, leaves few lines; for these the distinct documents are counted.
    """
    keys = _line_keys(F.col(text_col))
    sizes = materialise(docs.groupBy(_host(host_col)).agg(F.count_distinct(id_col).alias("docs")), "host-sizes")
    often = docs.select(_host(host_col), F.explode(F.array_distinct(keys)).alias("line")).where("line IS NOT NULL").groupBy(
        "host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs)
    too_frequent = _too_frequent(max_share, min_docs, max_docs)
    candidates = materialise(often.join(bounded_broadcast(sizes), "host").where(too_frequent).select("host", "line"), "frequent-lines")
    lines = docs.select(_host(host_col), F.col(id_col).alias("id"), *_text_keys(text_col), F.posexplode(keys).alias("at", "line"))
    places = materialise(lines.join(bounded_broadcast(candidates), ["host", "line"]), "line-places")
    counted = places.groupBy("host", "line").agg(F.count_distinct("id").alias("n")).join(
        bounded_broadcast(sizes), "host").where(too_frequent).select("host", "line")
    return places.join(bounded_broadcast(materialise(counted, "frequent-lines")), ["host", "line"]).groupBy(
        "host", "text_a", "text_b").agg(F.sort_array(F.collect_set("at")).alias("gone"))


def _text_keys(text_col: str) -> list[Column]:
    return [F.xxhash64(text_col).alias("text_a"), F.hash(text_col).alias("text_b")]


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, max_share: float, min_docs: int, max_docs: int,
            min_words: int, max_repeated: float, max_lost: float) -> DataFrame:
    """Every document as the struct ``row`` beside its measures, cleaned text and verdict."""
    places = materialise(frequent_line_places(docs, id_col, text_col, host_col, max_share, min_docs, max_docs), "frequent-places")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text"), _words(text).alias("words"),
        _host(host_col), *_text_keys(text_col),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        "row", "text", "host", "text_a", "text_b", "n_symbols", "n_dup_lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("gone")))
    left = F.when(F.col("gone").isNull(), F.col("n_words")).otherwise(F.size(_words(F.col("cleaned"))))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        measured.join(bounded_broadcast(places), ["host", "text_a", "text_b"], "left")
        .withColumn("cleaned", cleaned).withColumn("n_words_left", left.cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words_left") >= (1 - max_lost) * F.col("n_words")))
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_share: float = 0.2, min_docs: int = 20, max_docs: int = 30, min_words: int = 50,
                    max_repeated: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` measure the
    whole text.  ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated three-word runs.  ``kept``: not
    ``base_failed``, and no more than ``max_lost`` of the words in lines that
    are frequent on the document's host; ``n_words_left`` counts the others.
    Further columns of ``docs`` are ignored.  A null text counts as empty; a
    null host is a host of its own.  Rows that repeat an id count as one
    document of their host and are judged each; an empty table gives an empty
    result.
    """
    judged = _judged(docs, id_col, text_col, host_col, max_share, min_docs, max_docs, min_words, max_repeated, max_lost)
    return judged.select(F.col("row")[id_col].alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_words_left")


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_share: float = 0.2, min_docs: int = 20, max_docs: int = 30, min_words: int = 50,
                        max_repeated: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, without the lines that are frequent on their host."""
    judged = _judged(docs, id_col, text_col, host_col, max_share, min_docs, max_docs, min_words, max_repeated, max_lost)
    return judged.where("kept").select(
        *[(F.col("cleaned") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
