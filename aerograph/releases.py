"""Graphs of extract releases: the newest of each region as one graph, and changes between releases.

Releases are the well-formed extract files, by the region and release in their
paths.  Their vertex keys are ``(file, id)``, so one plan serves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.job import file_graphs, route_report_lines, write_reports
from aerograph.operators.traversal import hub_ids, min_stops_to_hub
from aerograph.plans import materialise
from aerograph.schema import EDGE_COLUMNS, VERTEX_COLUMNS
from aerograph.sources.graphml import region_of, release_key, release_of


def complete_releases(status: DataFrame) -> DataFrame:
    """``file, extract_region, release, age, previous_release, previous_file`` of every well-formed file.

    ``age`` is 1 for a region's greatest release, 2 for the next, and so on.
    Files whose path names no region or no release are left out.
    """
    files = status.where("complete").select("file", region_of(F.col("file")).alias("extract_region"),
                                            release_of(F.col("file")).alias("release")).where(
        (F.col("extract_region") != "") & release_key(F.col("release")).isNotNull())
    newest_first = Window.partitionBy("extract_region").orderBy(release_key(F.col("release")).desc(), F.col("file").desc())
    return files.select("*", F.row_number().over(newest_first).alias("age"),
                        F.lead("release").over(newest_first).alias("previous_release"),
                        F.lead("file").over(newest_first).alias("previous_file"))


def latest_release_graph(parsed: DataFrame, status: DataFrame) -> PropertyGraph:
    """The newest releases of all regions as one graph with ``bigint`` ids.

    The vertex and edge tables have the usual columns and also
    ``extract_region``, ``release`` and the ids within the file: ``local_id``,
    ``local_src``, ``local_dst``.  Every pair of region and local id gets a
    number of its own, also where an edge's end has no vertex.
    """
    newest = complete_releases(status).where("age = 1").select("file", "extract_region", "release")
    graph = file_graphs(parsed, newest)
    ends = graph.edges.select(F.explode(F.array("src", "dst")).alias("key"))
    keys = graph.vertices.select(F.col("id").alias("key")).unionByName(ends).distinct()
    keys = materialise(keys.withColumn("number", F.monotonically_increasing_id()), "vertex-numbers")

    def number(rows: DataFrame, column: str) -> DataFrame:
        named = keys.select(F.col("key").alias(column), F.col("number").alias(f"_{column}"))
        return rows.join(named, column).withColumn(f"local_{column}", F.col(column)["id"]).withColumn(
            column, F.col(f"_{column}")).drop(f"_{column}")

    releases = newest.select("file", "extract_region", "release")
    vertices = number(graph.vertices, "id").join(releases, "file")
    edges = number(number(graph.edges.withColumn("local_id", F.col("id")), "src"), "dst").join(releases, "file")
    origin = ["extract_region", "release", "local_id"]
    return PropertyGraph(vertices.select(*[name for name, _ in VERTEX_COLUMNS], *origin),
                         edges.select(*[name for name, _ in EDGE_COLUMNS], *origin, "local_src", "local_dst"))


def graph_rows(graph: PropertyGraph) -> DataFrame:
    """Both tables of :func:`latest_release_graph` as one, told apart by ``kind``."""
    vertices = graph.vertices.withColumn("kind", F.lit("vertex"))
    rows = vertices.unionByName(graph.edges.withColumn("kind", F.lit("edge")), allowMissingColumns=True)
    first = ["kind", "extract_region", "release", "local_id", "local_src", "local_dst", "id", "src", "dst"]
    return rows.select(*first, *[name for name, _ in VERTEX_COLUMNS[1:]], "dist", "labelE")


def route_report_changes(parsed: DataFrame, status: DataFrame, output: str, stamp: str = "release") -> DataFrame:
    """Write every release's route report, and compare it with that of the release before.

    The reports go to ``<output>/<file without .graphml>/<stamp>-b1.txt``.
    ``itineraries`` tells how often a release's report has the line,
    ``previous`` how often the earlier one has (null if there is none).
    """
    releases = materialise(complete_releases(status), "releases")
    lines = materialise(route_report_lines(file_graphs(parsed, releases), releases), "release-lines")
    write_reports(lines, output, stamp)
    counts = lines.where("section = 1").groupBy("file", "line").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    now = counts.select("file", "line", F.col("n").alias("itineraries"), none.alias("previous"))
    later = releases.where(F.col("previous_file").isNotNull()).select(
        F.col("file").alias("later"), F.col("previous_file").alias("file"))
    before = counts.join(later, "file").select(
        F.col("later").alias("file"), "line", none.alias("itineraries"), F.col("n").alias("previous"))
    both = now.unionByName(before).groupBy("file", "line").agg(
        F.sum("itineraries").alias("itineraries"), F.sum("previous").alias("previous"))
    return both.join(releases, "file").select(
        "extract_region", "release", "previous_release", "line", "itineraries",
        F.when(F.col("previous_release").isNotNull(), F.col("previous")).alias("previous"))


def hub_reachability_changes(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """Airports that can reach the hub in just one of the two newest releases of their region."""
    newest = materialise(complete_releases(status).where("age <= 2"), "newest-releases")
    pairs = newest.where("age = 1 AND previous_file IS NOT NULL")
    compared = pairs.select(F.explode(F.array("file", "previous_file")).alias("file"))
    graph = file_graphs(parsed, compared)
    airports = graph.airports().select("id").distinct()
    reaching = hub_ids(graph).unionByName(min_stops_to_hub(graph).select("id"))
    state = airports.join(reaching.withColumn("reaches", F.lit(True)), "id", "left")
    sides = pairs.select(
        "extract_region", F.col("previous_release").alias("old_release"), F.col("release").alias("new_release"),
        F.explode(F.array(F.struct(F.col("file"), F.lit(True).alias("new")),
                          F.struct(F.col("previous_file").alias("file"), F.lit(False).alias("new")))).alias("side"))
    rows = state.select(F.col("id.file").alias("file"), F.col("id.id").alias("id"), "reaches").join(
        sides.select("*", "side.*").drop("side"), "file")
    both = rows.groupBy("extract_region", "old_release", "new_release", "id").agg(
        F.count_if(F.col("reaches") & F.col("new")).alias("now"), F.count_if(F.col("reaches") & ~F.col("new")).alias("then"),
        (F.count(F.lit(1)) == 2).alias("in_both"))
    return both.where(F.col("now") != F.col("then")).select(
        "extract_region", "old_release", "new_release", "id",
        F.when(F.col("now") == 1, "gained").otherwise("lost").alias("change"), "in_both")
