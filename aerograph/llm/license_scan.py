"""Licence notices in documents, found by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.license_rules import BASE_PHRASES, Rule, signature_rules

# Words are runs of ASCII letters and digits and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every rule and phrase needs one of these words; most texts hold none and are never scanned.
MENTION = rf"(?i)licen[cs]e|rights{GAP}reserved|gpl|cc0|(?:cc|creative{GAP}commons){GAP}(?:by|attribution)" + (
    rf"|bsd|permission{GAP}(?:is{GAP}hereby|to{GAP}use)|redistribution{GAP}and{GAP}use")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _word_count(text: Column) -> Column:
    """Words in a stretch of spaced text, where each word has a space before it."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: list[Rule], phrases: dict[str, str]) -> Column:
    rows = [(rule, False) for rule in rules] + [(Rule(f" {p} ", p, label, 0, 1.0), True)
                                                for p, label in phrases.items()]
    return F.array(*[
        F.struct(
            F.lit(number).alias("number"), F.lit(rule.keyword).alias("keyword"),
            F.lit(f" {rule.pattern}(?= )").alias("pattern"), F.lit(rule.label).alias("label"),
            F.lit(rule.priority).alias("priority"), F.lit(rule.confidence).alias("confidence"),
            F.lit(is_base).alias("is_base"),
        )
        for number, (rule, is_base) in enumerate(rows)
    ])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: list[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Every place where a rule's pattern or a phrase stands in a text.

    Returns ``id_col, copy, label, confidence, is_base, first, last`` (word numbers
    from 0) and ``suppressed``; ``copy`` is a hash of the text, and rows that
    repeat id and text have their notices once.  A rule is tried only on texts that hold its
    keyword.  A detection is suppressed if another one covers its words: the
    longer one wins, on equal words the higher priority, then the earlier
    rule.  Phrases are never suppressed and suppress nothing.
    """
    table = _rule_table(signature_rules() if rules is None else rules,
                        BASE_PHRASES if phrases is None else phrases)
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.translate(text_col, _UPPER, _LOWER), GAP, " "), F.lit(" "))
    tried = (
        docs.where(F.col(text_col).rlike(MENTION))
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.regexp_replace(spaced, "  +", " ").alias("spaced"))
        .select("id", "copy", "spaced", F.explode(F.filter(table, lambda r: F.contains(F.col("spaced"), r["keyword"])))
                .alias("rule"))
        .select("id", "copy", "rule", F.regexp_extract_all("spaced", F.col("rule.pattern"), F.lit(0)).alias("found"),
                "spaced")
        .where(F.size("found") > 0)
    )
    # The text between the matches tells at which word each of them starts.
    between = F.split("spaced", F.col("rule.pattern"), -1)
    pieces = tried.select("id", "copy", "rule.*", F.posexplode(F.arrays_zip(F.col("found"), between.alias("gap"))).alias(
        "place", "piece")).where(F.col("piece.found").isNotNull()).dropDuplicates(["id", "copy", "number", "place"])
    before = Window.partitionBy("id", "copy", "number").orderBy("place")
    spans = pieces.select(
        "id", "copy", "number", "label", "priority", "confidence", "is_base", _word_count(F.col("piece.found")).alias("n"),
        (F.sum(_word_count(F.col("piece.gap"))).over(before)
         + F.sum(_word_count(F.col("piece.found"))).over(before)
         - _word_count(F.col("piece.found"))).alias("first"),
    ).withColumn("last", F.col("first") + F.col("n") - 1)
    earlier = Window.partitionBy("id", "copy", "is_base").orderBy(
        "first", F.desc("last"), F.desc("priority"), "number"
    ).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(earlier) >= F.col("last"), F.lit(False))
    return spans.select(
        F.col("id").alias(id_col), "copy", "label", "confidence", "is_base", "first", "last",
        (covered & ~F.col("is_base")).alias("suppressed"),
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with what its whole text says about licences.

    ``id_col, n_words``; ``n_base, first_word, last_word, base_labels`` for
    the plain phrases (number of places, smallest and largest start);
    ``labels`` for phrases and surviving rules together (sorted, joined by
    commas); ``score``, the confidence of the surest detection, 0 without any.
    Null and empty texts have no words and no labels.  Rows that repeat an id
    each have the result of their own text; an empty table gives an empty result.
    """
    notices = find_notices(docs, id_col, text_col).where(~F.col("suppressed"))
    is_base = F.col("is_base")
    labels = notices.groupBy(id_col, "copy").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("first"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(is_base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("confidence").alias("score"),
    )
    counted = docs.select(id_col, F.xxhash64(text_col).alias("copy"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
                          .alias("n_words"))
    return counted.join(labels, [id_col, "copy"], "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
