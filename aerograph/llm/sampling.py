"""Bounded samples to fit models on, chosen by id so that every run draws the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 40


def draw(id_col: str, share: Column | float) -> Column:
    """Condition that holds for about ``share`` of all ids, and always for the same ones."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SLOTS)) < share * F.lit(float(_SLOTS))


def sample_per_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, or all of a smaller one.

    Class sizes come from an aggregate of one row per class, which is
    broadcast: ``class_col`` has to be a label with few values.
    """
    sizes = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("_size"))
    return rows.join(F.broadcast(sizes), class_col).where(draw(id_col, per_class / F.col("_size"))).drop("_size")
