"""Grouped aggregates shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_sorted(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """One row per group of ``keys`` with the ascending list of ``value``.

    Repeats are kept and NULL values left out; a group whose values are all
    NULL keeps its row with an empty list.  Rows are first counted per
    (group, value), so the shuffle carries distinct values with counts rather
    than every row, and the sort runs on distinct values only.  The list is
    expanded back to one element per row at the end.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        .alias("_vn")
    )
    present = F.filter(F.col("_vn"), lambda x: x["v"].isNotNull())
    expanded = F.flatten(F.transform(present, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return grouped.select(*keys, expanded.alias(alias))
