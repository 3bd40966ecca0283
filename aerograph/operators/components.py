"""Connected and strongly connected components.

Components are labelled by their smallest node id.  Undirected components are
found by contraction: each round merges every node into a neighbour, so the
graph shrinks by a constant factor whatever its diameter.  Directed ones use
min-propagation, where each round joins the arcs with the nodes whose label
changed in the round before.  Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.network import route_arcs_by_ends, route_nodes
from aerograph.plans import cut_lineage, deal, materialise


def _propagate_min(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """Spread the smallest label along ``arcs`` (src -> dst) to a fixed point.

    ``labels`` has ``id, label``; returns the settled ``id, label``.
    """
    labels = cut_lineage(labels)
    frontier = labels
    while True:
        msgs = arcs.join(frontier.select(F.col("id").alias("src"), F.col("label").alias("msg")), "src")
        best = msgs.groupBy(F.col("dst").alias("id")).agg(F.min("msg").alias("msg"))
        changed = cut_lineage(
            best.join(labels, "id").where(F.col("msg") < F.col("label"))
            .select("id", F.col("msg").alias("label"))
        )
        if changed.count() == 0:
            return labels
        labels = cut_lineage(labels.join(changed.select("id"), "id", "left_anti").unionByName(changed))
        frontier = changed


def component_labels(edges: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``edges`` (two columns of node ids).

    Returns ``id, component``, the component being its smallest node id.
    Edges with a null end and self-loops are ignored; repeated edges count
    once.  Each round every node joins the neighbour (or itself) that comes
    first in a random order; the edges are then rewritten between the
    survivors until none is left.  Each order serves two rounds: the first
    makes the earliest neighbour of a hub the neighbour of all the others, the
    second merges them; a new order then keeps long chains shrinking.
    """
    a, b = edges.columns[:2]
    rest = materialise(
        edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b")).distinct(),
        "edges",
    )
    left = rest.count()
    if not left:
        return rest.select(F.col("a").alias("id"), F.col("a").alias("component"))
    rounds = []
    while left:
        order = F.lit(len(rounds) // 2)
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = materialise(
            both.groupBy(F.col("a").alias("id"))
            .agg(F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("n"))).alias("first"))
            .select("id", F.least("first", F.struct(F.xxhash64("id", order).alias("h"), F.col("id").alias("n")))
                    .getField("n").alias("parent")),
            "parents",
        )
        rounds.append(parent)
        survivors = (
            rest.join(parent.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parent.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b")
            .where(F.col("pa") != F.col("pb"))
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
        )
        rest = materialise(deal(survivors, left, "a", "b").distinct(), "edges")
        left = rest.count()
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        labels = rounds.pop().join(later, "parent", "left").select(
            "id", F.coalesce("root", "parent").alias("parent")
        )
    labels = materialise(labels, "roots")
    smallest = labels.groupBy("parent").agg(F.min("id").alias("component"))
    return labels.join(smallest, "parent").select("id", "component")


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Weakly connected components: ``id, component`` (smallest id in it)."""
    labels = component_labels(route_arcs_by_ends(graph).select("src", "dst"))
    return route_nodes(graph).join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def strongly_connected_components(graph: PropertyGraph, trim_rounds: int = 3) -> DataFrame:
    """Strongly connected components: ``id, component`` (smallest id in it).

    Forward-backward colouring: a forward min-propagation gives each node the
    smallest id that reaches it; a node whose colour is its own id is a root,
    and the nodes of its colour that reach it backwards form its component.
    Those are removed and the rest is coloured again.  Before colouring, nodes
    without incoming or outgoing arcs are peeled off as single components.
    """
    nodes = cut_lineage(route_nodes(graph))
    arcs = cut_lineage(
        route_arcs_by_ends(graph).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    done = []
    while nodes.count() > 0:
        for _ in range(trim_rounds):
            has_in = arcs.select(F.col("dst").alias("id")).distinct()
            has_out = arcs.select(F.col("src").alias("id")).distinct()
            trivial = cut_lineage(
                nodes.join(has_in, "id", "left_anti").unionByName(nodes.join(has_out, "id", "left_anti"))
                .distinct()
            )
            if trivial.count() == 0:
                break
            done.append(trivial.select("id", F.col("id").alias("component")))
            nodes, arcs = _remove(nodes, arcs, trivial)
        if nodes.count() == 0:
            break
        colour = _propagate_min(nodes.select("id", F.col("id").alias("label")), arcs)
        colour = colour.select("id", F.col("label").alias("grp"))
        same = cut_lineage(
            arcs.join(colour.withColumnRenamed("id", "src"), "src")
            .join(colour.select(F.col("id").alias("dst"), F.col("grp").alias("g2")), "dst")
            .where(F.col("grp") == F.col("g2"))
            .select(F.col("dst").alias("src"), F.col("src").alias("dst"), "grp")
        )
        roots = colour.where(F.col("id") == F.col("grp"))
        members = _reach(roots, same)
        done.append(members.select("id", F.col("grp").alias("component")))
        nodes, arcs = _remove(nodes, arcs, members.select("id"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _reach(roots: DataFrame, arcs: DataFrame) -> DataFrame:
    """Nodes reachable from ``roots`` along ``arcs`` within the same ``grp``."""
    reached = cut_lineage(roots.select("id", "grp"))
    frontier = reached
    while True:
        step = arcs.join(frontier.select(F.col("id").alias("src"), "grp"), ["src", "grp"]).select(
            F.col("dst").alias("id"), "grp"
        ).distinct()
        new = cut_lineage(step.join(reached, ["id", "grp"], "left_anti"))
        if new.count() == 0:
            return reached
        reached = cut_lineage(reached.unionByName(new))
        frontier = new


def _remove(nodes: DataFrame, arcs: DataFrame, gone: DataFrame):
    gone = gone.select("id")
    nodes = cut_lineage(nodes.join(gone, "id", "left_anti"))
    arcs = cut_lineage(
        arcs.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
        .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
    )
    return nodes, arcs
