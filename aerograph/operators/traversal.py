"""Traversals of the route network: fewest stops and least distance to a hub.

Both are level-synchronous iterations of joins over the distinct arc pairs.
Each round's frontier is checkpointed to the shared checkpoint folder, so
plans stay small and a lost executor costs one round.  A frontier small
enough is broadcast, so the arc table is scanned without a shuffle; larger
frontiers use a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs_by_ends
from aerograph.plans import cut_lineage
from aerograph.plans.joins import DEFAULT_BROADCAST_ROWS
from aerograph.schema import DEFAULT_HUB


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= DEFAULT_BROADCAST_ROWS else df


def hub_ids(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Ids with an airport row whose code equals ``hub`` exactly."""
    return graph.airports().where(F.col("code") == hub).select("id").distinct()


def min_stops_to_hub(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """For each non-hub node with a path to a hub, the fewest stops (arcs - 1).

    Breadth-first search backwards from the hubs over distinct arc pairs.
    """
    arcs = cut_lineage(route_arcs_by_ends(graph).select("src", "dst").distinct())
    visited = cut_lineage(hub_ids(graph, hub).withColumn("hops", F.lit(0)))
    frontier, size, level = visited, visited.count(), 0
    while size > 0:
        level += 1
        f = _maybe_broadcast(frontier.select(F.col("id").alias("dst")), size)
        reached = arcs.join(f, "dst").select(F.col("src").alias("id")).distinct()
        new = cut_lineage(reached.join(visited, "id", "left_anti").withColumn("hops", F.lit(level)))
        size = new.count()
        if size:
            visited = cut_lineage(visited.unionByName(new))
        frontier = new
    return visited.where(F.col("hops") > 0).select("id", (F.col("hops") - 1).cast("int").alias("stops"))


def shortest_distance_to_hub(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """For each non-hub node, the least total ``dist`` of a path to a hub.

    Arcs with NULL or negative distance are unusable.  Bellman-Ford from the
    hubs backwards: each round relaxes only the arcs into nodes improved in
    the previous round, until nothing improves.
    """
    arcs = cut_lineage(
        route_arcs_by_ends(graph).where(F.col("dist").isNotNull() & (F.col("dist") >= 0))
        .groupBy("src", "dst").agg(F.min("dist").cast("long").alias("w"))
    )
    hubs = hub_ids(graph, hub)
    best = cut_lineage(hubs.withColumn("miles", F.lit(0).cast("long")))
    frontier, size = best, best.count()
    while size > 0:
        f = _maybe_broadcast(frontier.select(F.col("id").alias("dst"), F.col("miles").alias("m")), size)
        cand = arcs.join(f, "dst").groupBy(F.col("src").alias("id")).agg(
            F.min(F.col("m") + F.col("w")).alias("cand")
        )
        old = best.select("id", F.col("miles").alias("old"))
        improved = cut_lineage(
            cand.join(old, "id", "left").where(F.col("old").isNull() | (F.col("cand") < F.col("old")))
            .select("id", F.col("cand").alias("miles"))
        )
        size = improved.count()
        if size:
            best = cut_lineage(best.join(improved.select("id"), "id", "left_anti").unionByName(improved))
        frontier = improved
    return best.join(hubs, "id", "left_anti").select("id", "miles")
