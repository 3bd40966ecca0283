"""Communities of the route network by modularity."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs, route_nodes
from aerograph.plans import materialise


def _settle(weights: DataFrame, nodes: DataFrame, inside: float, total: float, min_gain: float):
    """Move nodes between communities until modularity stops rising.

    ``weights`` (``u, v, w``, both ways, no self-loops) and ``nodes``
    (``id, degree``) describe the graph; ``inside`` is the weight of its
    self-loops and ``total`` that of everything.  Each round a random half of
    the nodes, as seen from the others' places, joins the neighbouring
    community with the greatest gain.  Returns the best ``id, community,
    degree`` seen, its modularity and the modularity at the start.
    """
    labels = nodes.select("id", F.col("id").alias("community"), "degree")
    best = best_score = first_score = None
    idle = 0
    for turn in count():
        sizes = labels.groupBy("community").agg(F.sum("degree").alias("size"))
        links = materialise(
            weights.join(labels.select(F.col("id").alias("v"), "community"), "v")
            .groupBy(F.col("u").alias("id"), "community").agg(F.sum("w").alias("w"))
            .join(labels.select("id", F.col("community").alias("own"), "degree"), "id")
            .join(sizes, "community"), "community-links")
        within = links.where("community = own").agg(F.coalesce(F.sum("w"), F.lit(0.0))).first()[0]
        spread = sizes.agg(F.sum((F.col("size") / total) ** 2)).first()[0]
        score = (within + inside) / total - spread
        first_score = score if first_score is None else first_score
        idle = idle + 1 if best_score is not None and score < best_score + min_gain else 0
        if best_score is None or score > best_score:
            best, best_score = labels, score
        if idle == 2:
            return best, best_score, first_score
        others = F.col("size") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0.0)
        gain = F.col("w") - F.col("degree") * others / total
        choice = links.where(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0).groupBy("id").agg(
            F.max(F.struct(gain.alias("gain"), "community")).alias("to"),
            F.max(F.when(F.col("community") == F.col("own"), gain)).alias("stay"))
        # Without a link into its own community a node has only the others' size to lose there.
        own_size = sizes.select("community", F.col("size").alias("own_size"))
        moved = labels.join(choice, "id", "left").join(own_size, "community")
        stay = F.coalesce("stay", -F.col("degree") * (F.col("own_size") - F.col("degree")) / total)
        labels = materialise(moved.select("id", F.when(F.col("to.gain") > stay + 1e-12, F.col("to.community"))
                                          .otherwise(F.col("community")).alias("community"), "degree"), "communities")


def route_communities(graph: PropertyGraph, min_gain: float = 5e-3) -> DataFrame:
    """Densely connected groups of airports: ``id, community, members``.

    Routes count both ways, parallel ones each, self-loops not at all.  Nodes
    move between communities until modularity rises by less than ``min_gain``
    in two rounds; then each community becomes one node and the moves start
    again, until a whole level gains less than that.  A community is named by
    its smallest id; airports without routes are communities of their own.
    """
    arcs = route_arcs(graph).where(F.col("src") != F.col("dst"))
    ends = F.explode(F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
                             F.struct(F.col("dst").alias("u"), F.col("src").alias("v"))))
    weights = materialise(arcs.select(ends.alias("e")).groupBy("e.u", "e.v").agg(
        F.count(F.lit(1)).cast("double").alias("w")), "route-weights")
    airports = route_nodes(graph)
    total = weights.agg(F.sum("w")).first()[0]
    if not total:
        return airports.select("id", F.col("id").alias("community"), F.lit(1).cast("long").alias("members"))
    nodes = materialise(weights.groupBy(F.col("u").alias("id")).agg(F.sum("w").alias("degree")), "route-nodes")
    places, inside = nodes.select("id", F.col("id").alias("at")), 0.0
    while True:
        level, score, before = _settle(weights, nodes, inside, total, min_gain)
        if score < before + min_gain:
            break
        step = level.select(F.col("id").alias("at"), "community")
        places = materialise(places.join(step, "at").select("id", F.col("community").alias("at")), "places")
        merged = materialise(
            weights.join(step.toDF("u", "cu"), "u").join(step.toDF("v", "cv"), "v")
            .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")), "merged-weights")
        inside += merged.where("u = v").agg(F.coalesce(F.sum("w"), F.lit(0.0))).first()[0]
        weights = merged.where("u != v")
        nodes = level.groupBy(F.col("community").alias("id")).agg(F.sum("degree").alias("degree"))
    everywhere = airports.join(places, "id", "left").withColumn("at", F.coalesce("at", "id"))
    groups = everywhere.groupBy("at").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("members"))
    return everywhere.join(groups, "at").select("id", "community", "members")
