"""What the closure of an airport cuts off from a hub.

An airport depends on another if all its connections to the hubs pass through
it: in the network walked backwards from the hubs, the other one dominates it.
Any breadth-first tree gives each airport a list of possible dominators, the
airports on its own branch.  From these, all that some other connection avoids
are taken away, and each loss is passed on to the airports behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs_by_ends
from aerograph.operators.traversal import hub_ids
from aerograph.plans import bounded_broadcast, materialise
from aerograph.schema import DEFAULT_HUB


def hub_branches(arcs: DataFrame, hubs: DataFrame) -> DataFrame:
    """``id, branch`` of every node with a path to a hub: the nodes on a shortest one, the hub first.

    Each round adds the nodes one route further away; rounds are written, not rewritten.
    """
    frontier = materialise(hubs.select("id", F.array().cast("array<bigint>").alias("branch")), "branches")
    found = frontier
    while not frontier.isEmpty():
        near = frontier.select(F.col("id").alias("dst"), F.concat("branch", F.array("id")).alias("branch"))
        next_ones = arcs.join(bounded_broadcast(near), "dst").groupBy(F.col("src").alias("id")).agg(
            F.min_by("branch", "dst").alias("branch"))
        frontier = materialise(next_ones.join(found.select("id"), "id", "left_anti"), "branches")
        found = found.unionByName(frontier)
    return found


def hub_dependencies(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """``id, needs``: every node with each other node that all its paths to the hubs pass through.

    Only the losses of the last round are joined in each round.  The table of
    possible pairs holds as many rows as all shortest paths have stops.
    """
    arcs = materialise(route_arcs_by_ends(graph).where("src <> dst").select("src", "dst").distinct(), "arcs")
    branches = hub_branches(arcs, hub_ids(graph, hub))
    # Only routes towards a hub can lead there.
    arcs = materialise(arcs.join(branches.select(F.col("id").alias("dst")), "dst", "left_semi"), "arcs-to-hubs")
    possible = materialise(branches.select("id", F.explode("branch").alias("needs")), "possible")
    onward = possible.join(arcs.withColumnRenamed("src", "id"), "id").where("dst <> needs")
    avoided = onward.join(possible.select(F.col("id").alias("dst"), "needs"), ["dst", "needs"], "left_anti")
    lost = materialise(avoided.select("id", "needs").distinct(), "avoided")
    gone = lost
    while not lost.isEmpty():
        behind = arcs.join(bounded_broadcast(lost.withColumnRenamed("id", "dst")), "dst").where("src <> needs").select(
            F.col("src").alias("id"), "needs").distinct()
        lost = materialise(behind.join(possible, ["id", "needs"], "left_semi").join(gone, ["id", "needs"], "left_anti"), "avoided")
        gone = gone.unionByName(lost)
    return possible.join(gone, ["id", "needs"], "left_anti")


def hub_closure_impact(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """``id, cut_off``: airports whose closure alone cuts others off from every hub, and how many.

    Hubs can be closed too.  The closed airport itself does not count.
    """
    return hub_dependencies(graph, hub).groupBy(F.col("needs").alias("id")).agg(F.count(F.lit(1)).alias("cut_off"))
