"""Where to place hubs, so that as many airports as possible have a non-stop route to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs_by_ends, route_nodes
from aerograph.plans import materialise


def hub_placement(graph: PropertyGraph, hubs: int = 20) -> DataFrame:
    """``rank, id, added, covered``: up to ``hubs`` airports, each covering the most airports not covered before.

    An airport covers itself and all with a route to it; ties go to the
    smaller id.  The choice ends early when every airport is covered.  Instead
    of counting anew for each hub, a round takes the newly covered airports off
    the counts of the others that cover them, so each route is counted down once.
    """
    nodes = route_nodes(graph)
    # Every airport covers itself, so self-loops are left to the nodes and no pair comes from both tables.
    arcs = route_arcs_by_ends(graph).where("src <> dst").select("src", "dst").distinct()
    covers = materialise(arcs.select(F.col("dst").alias("hub"), F.col("src").alias("id")).unionByName(
        nodes.select(F.col("id").alias("hub"), "id")), "covers")
    gains = materialise(covers.groupBy("hub").agg(F.count(F.lit(1)).alias("gain")), "gains")
    done, chosen, covered = None, [], 0
    while len(chosen) < hubs:
        best = gains.orderBy(F.desc("gain"), "hub").first()
        if best is None or best.gain == 0:
            break
        covered += best.gain
        chosen.append((len(chosen) + 1, best.hub, best.gain, covered))
        new = covers.where(F.col("hub") == best.hub).select("id")
        new = materialise(new if done is None else new.join(done, "id", "left_anti"), "covered")
        done = new if done is None else done.unionByName(new)
        taken = covers.join(new, "id").groupBy("hub").agg(F.count(F.lit(1)).alias("taken"))
        gains = materialise(gains.join(taken, "hub", "left").select(
            "hub", (F.col("gain") - F.coalesce("taken", F.lit(0))).alias("gain")), "gains")
    return nodes.sparkSession.createDataFrame(chosen, "rank int, id bigint, added bigint, covered bigint")
