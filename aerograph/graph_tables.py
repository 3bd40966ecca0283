"""Publishing the graph as label-partitioned tables, with a quarantine table.

Vertices keep one row per distinct whole row; edges keep one row per
distinct whole row whose two ends have vertex rows.  Further copies and
dangling edges go to a quarantine table with a reason.  The dangling
check flags each end with a join on the distinct ids (whole rows may hold
NULLs, so rows are never matched by value); whole rows are then counted per
distinct row and written once, and all tables are made from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.plans import materialise
from aerograph.schema import EDGE_COLUMNS, VERTEX_COLUMNS


def _copies(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def _repeat(df: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times (rows with zero vanish)."""
    return df.where(F.col(times) > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))
    ).drop("_copy")


def split_graph(graph: PropertyGraph):
    """Kept vertices, kept edges and quarantined rows ``(table, label, reason, row)``."""
    vcols = [n for n, _ in VERTEX_COLUMNS]
    ecols = [n for n, _ in EDGE_COLUMNS]
    v = materialise(_copies(graph.vertices.select(*vcols), vcols), "counted-vertices")
    kept_v = v.select(*vcols)
    extra_v = _repeat(v.withColumn("_extra", F.col("_n") - 1), "_extra").select(
        F.lit("vertices").alias("table"), F.col("labelV").alias("label"), F.lit("duplicate").alias("reason"),
        F.to_json(F.struct(*vcols)).alias("row"),
    )
    ids = graph.vertices.select("id").distinct()
    s_ids = ids.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    d_ids = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    # Sources come last: equal rows then lie together already, and counting them needs no further shuffle.
    ends = graph.edges.select(*ecols).join(d_ids, "dst", "left").join(s_ids, "src", "left").withColumn(
        "_ok", F.coalesce(F.col("_s") & F.col("_d"), F.lit(False)))
    flagged = materialise(_copies(ends, [*ecols, "_ok"]), "counted-edges")
    ok = flagged.where("_ok")
    dangling = flagged.where("NOT _ok")
    kept_e = ok.select(*ecols)
    edge_row = F.to_json(F.struct(*ecols)).alias("row")
    extra_e = _repeat(ok.withColumn("_extra", F.col("_n") - 1), "_extra").select(
        F.lit("edges").alias("table"), F.col("labelE").alias("label"), F.lit("duplicate").alias("reason"), edge_row)
    bad_e = _repeat(dangling, "_n").select(
        F.lit("edges").alias("table"), F.col("labelE").alias("label"), F.lit("dangling").alias("reason"), edge_row)
    return kept_v, kept_e, extra_v.unionByName(extra_e).unionByName(bad_e)


def write_graph_tables(graph: PropertyGraph, path: str) -> DataFrame:
    """Write kept vertices and edges partitioned by label, and the quarantine table.

    Output folders under ``path``: ``vertices`` (by ``labelV``), ``edges``
    (by ``labelE``) and ``quarantine``.  A rerun replaces them.  Returns kept
    and quarantined row counts per (table, label) with the labels exactly as
    written in the rows (folder names need not keep them exactly).
    """
    root = path.rstrip("/")
    kept_v, kept_e, quarantine = split_graph(graph)
    kept_v.write.mode("overwrite").partitionBy("labelV").parquet(f"{root}/vertices")
    kept_e.write.mode("overwrite").partitionBy("labelE").parquet(f"{root}/edges")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    v = kept_v.groupBy("labelV").agg(F.count(F.lit(1)).alias("kept"))
    e = kept_e.groupBy("labelE").agg(F.count(F.lit(1)).alias("kept"))
    q = quarantine.groupBy("table", "label").agg(F.count(F.lit(1)).alias("quarantined"))
    kept = v.select(F.lit("vertices").alias("table"), F.col("labelV").alias("label"), "kept").unionByName(
        e.select(F.lit("edges").alias("table"), F.col("labelE").alias("label"), "kept"))
    return kept.join(q, ["table", "label"], "full").select(
        "table", "label", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"))
