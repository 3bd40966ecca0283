"""Candidates for new non-stop routes: pairs that many one-stop connections link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs_by_ends
from aerograph.plans import bounded_broadcast, materialise

_SEEDS = 1000


def _ranked(pairs: DataFrame, arcs: DataFrame, top: int) -> DataFrame:
    """The ``top`` best of ``src, dst, stops`` without a direct route."""
    return pairs.where("src <> dst").join(arcs, ["src", "dst"], "left_anti").orderBy(F.desc("stops"), "src", "dst").limit(top)


def _least_stops(arcs: DataFrame, leaving: DataFrame, arriving: DataFrame, top: int) -> int:
    """A number of stops that at least ``top`` pairs reach, found among the best connected airports."""
    first = arcs.join(F.broadcast(leaving.orderBy(F.desc("n"), "src").limit(_SEEDS)), "src").select("src", F.col("dst").alias("stop"))
    second = arcs.join(F.broadcast(arriving.orderBy(F.desc("n"), "dst").limit(_SEEDS)), "dst").select(F.col("src").alias("stop"), "dst")
    pairs = first.join(second, "stop").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("stops"))
    best = _ranked(pairs, arcs, top).agg(F.count(F.lit(1)).alias("found"), F.min("stops").alias("least")).first()
    return best["least"] if best["found"] == top else 1


def new_route_candidates(graph: PropertyGraph, top: int = 100) -> DataFrame:
    """The ``top`` pairs without a direct route by their number of different one-stop connections.

    Returns ``rank, src, dst, stops``, ties by ``src`` and ``dst``.  The result
    is exact, but most pairs are never listed.  The best connected airports
    show how many stops ``least`` a pair needs to be among the best.  Origins with fewer routes and
    targets with fewer arrivals are out.  A pair with that many stops in common
    also shares one beside its origin's ``least - 1`` busiest; so the
    busiest stops list no pairs, and are only looked up for those found.
    """
    arcs = materialise(route_arcs_by_ends(graph).where("src <> dst").select("src", "dst").distinct(), "arcs")
    leaving = materialise(arcs.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "leaving")
    arriving = materialise(arcs.groupBy("dst").agg(F.count(F.lit(1)).alias("n")), "arriving")
    least = _least_stops(arcs, leaving, arriving, top)
    origins = bounded_broadcast(leaving.where(F.col("n") >= least).select("src"))
    targets = bounded_broadcast(arriving.where(F.col("n") >= least).select("dst"))
    second = materialise(arcs.join(targets, "dst").select(F.col("src").alias("stop"), "dst"), "second-routes")
    pairs_of = second.groupBy("stop").agg(F.count(F.lit(1)).alias("busy"))
    busiest = Window.partitionBy("src").orderBy(F.desc("busy"), "stop")
    first = materialise(arcs.join(origins, "src").withColumnRenamed("dst", "stop").join(pairs_of, "stop").select(
        "src", "stop", (F.row_number().over(busiest) < least).alias("aside")), "first-routes")
    listed = materialise(first.where("NOT aside").join(second, "stop").where("src <> dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("stops")), "listed-pairs")
    aside = listed.join(first.where("aside").select("src", "stop"), "src").join(second, ["stop", "dst"], "left_semi").groupBy(
        "src", "dst").agg(F.count(F.lit(1)).alias("more"))
    pairs = listed.join(aside, ["src", "dst"], "left").select(
        "src", "dst", (F.col("stops") + F.coalesce("more", F.lit(0))).alias("stops"))
    order = Window.orderBy(F.desc("stops"), "src", "dst")
    return _ranked(pairs, arcs, top).select(F.row_number().over(order).alias("rank"), "src", "dst", "stops")


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) that lists all pairs.
NEW_ROUTE_CANDIDATES_SQL = """
WITH n AS (SELECT DISTINCT id FROM vertices WHERE labelV = 'airport'),
a AS (SELECT DISTINCT src, dst FROM edges WHERE labelE = 'route' AND src <> dst
      AND src IN (SELECT id FROM n) AND dst IN (SELECT id FROM n)),
p AS (SELECT x.src, y.dst, COUNT(*) AS stops FROM a x JOIN a y ON x.dst = y.src
      WHERE x.src <> y.dst GROUP BY x.src, y.dst)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, src, dst) AS INTEGER) AS rank, src, dst, stops
FROM p WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.src = p.src AND a.dst = p.dst)
ORDER BY stops DESC, src, dst LIMIT 100
"""
