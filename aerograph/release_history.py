"""Releases over time: what held from which release to which, and what was in force when.

Releases are the well-formed extract files; see :mod:`aerograph.releases`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.job import file_graphs
from aerograph.operators.traversal import hub_ids, min_stops_to_hub
from aerograph.plans import materialise
from aerograph.releases import complete_releases
from aerograph.schema import AIRPORT, ROUTE
from aerograph.sources.graphml import graphml_edges, graphml_vertices, region_of

STATE = ["type", "code", "icao", "desc", "region", "runways", "longest", "elev", "country", "city", "lat", "lon",
         "author", "date"]


def airport_release_history(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """One row per airport and run of successive releases in which its properties stay the same.

    Returns ``extract_region, id, from_release, to_release, current`` and the
    properties.  ``current``: the run reaches the region's newest release.  Nulls
    are equal, and so are NaNs.  A release without the airport ends its run.
    Of several node elements with one id the last one counts.
    """
    releases = complete_releases(status).select("file", "extract_region", "release", "age")
    airports = graphml_vertices(parsed, status, keep=("seq",)).where(F.col("labelV") == AIRPORT).groupBy("file", "id").agg(
        F.max_by(F.struct(*STATE), "seq").alias("state"))
    # The greatest age is the oldest release, so ages fall by one from release to release.
    in_order = Window.partitionBy("extract_region", "id").orderBy(F.desc("age"))
    goes_on = (F.lag("age").over(in_order) == F.col("age") + 1) & F.lag("state").over(in_order).eqNullSafe(F.col("state"))
    runs = airports.join(releases, "file").withColumn(
        "starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn(
        "run", F.sum("starts").over(in_order))
    return runs.groupBy("extract_region", "id", "run").agg(
        F.max_by("release", "age").alias("from_release"), F.min_by("release", "age").alias("to_release"),
        (F.min("age") == 1).alias("current"), F.max_by("state", "age").alias("state"),
    ).select("extract_region", "id", "from_release", "to_release", "current", "state.*")


def release_sizes(parsed: DataFrame, releases: DataFrame) -> DataFrame:
    """``file, airports, routes, connected`` of the ``releases``: airports, routes between them, and airports with a way to the hub."""
    graph = file_graphs(parsed, releases)
    airports = graph.airports().select("id").distinct()
    ends = [airports.withColumnRenamed("id", end) for end in ("src", "dst")]
    routes = graph.routes().join(ends[0], "src", "left_semi").join(ends[1], "dst", "left_semi")
    connected = hub_ids(graph).unionByName(min_stops_to_hub(graph).select("id"))
    parts = [rows.groupBy(key.alias("file")).agg(F.count(F.lit(1)).alias(name)) for rows, key, name in (
        (airports, F.col("id.file"), "airports"), (routes, F.col("src.file"), "routes"),
        (connected, F.col("id.file"), "connected"))]
    sizes = releases.select("file")
    for part in parts:
        sizes = sizes.join(part, "file", "left")
    return sizes.fillna(0, ["airports", "routes", "connected"])


def _months(first: F.Column, last: F.Column) -> F.Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def _month(time: str) -> F.Column:
    """First day of the month in UTC, whatever the session's time zone."""
    days = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.trunc(days, "month")


def monthly_network_report(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """The release in force in each region at the end of each month, with the size of its network.

    In force is the greatest release that has landed so far.  Landings and
    month ends are merged in one sorted window per region, so no landing is
    compared with every month.  Returns ``extract_region, month, release,
    airports, routes, connected``, from a region's first landing to the last
    landing anywhere.
    """
    releases = materialise(complete_releases(status).join(status.select("file", _month("landed_at").alias("month")), "file"),
                           "landed-releases")
    last = releases.agg(F.max("month").alias("last"))
    landings = releases.groupBy("extract_region", "month").agg(F.min(F.struct("age", "file", "release")).alias("newest"))
    ends = landings.groupBy("extract_region").agg(F.min("month").alias("first")).join(F.broadcast(last)).select(
        "extract_region", F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    so_far = Window.partitionBy("extract_region").orderBy("month")
    in_force = ends.join(landings, ["extract_region", "month"], "left").select(
        "extract_region", "month", F.min("newest").over(so_far).alias("newest")).select("extract_region", "month", "newest.*")
    in_force = materialise(in_force, "releases-in-force")
    sizes = release_sizes(parsed, in_force.select("file").distinct())
    return in_force.join(sizes, "file").select("extract_region", "month", "release", "airports", "routes", "connected")


def destination_summaries(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """``file, month, destinations`` of every well-formed file: a sketch of the airports that its routes lead to.

    Store them: any set of releases can be counted from its summaries alone.
    """
    destination = F.concat_ws("/", region_of(F.col("file")), F.col("dst").cast("string"))
    sketches = graphml_edges(parsed, status).where(F.col("labelE") == ROUTE).groupBy("file").agg(
        F.hll_sketch_agg(destination, F.lit(14)).alias("destinations"))
    files = status.where(F.col("complete") & (region_of(F.col("file")) != "")).select("file", _month("landed_at").alias("month"))
    return files.join(sketches, "file", "left")


def destination_span_counts(summaries: DataFrame) -> DataFrame:
    """Releases and distinct destinations of every span of months, from :func:`destination_summaries`.

    Returns ``from_month, to_month, releases, destinations``; the last is
    approximate, with a standard error below 1%.  Summaries are merged per
    month first, so spans read as many sketches as there are months.
    """
    monthly = materialise(summaries.groupBy("month").agg(
        F.count(F.lit(1)).alias("releases"), F.hll_union_agg("destinations").alias("destinations")), "monthly-summaries")
    months = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    ends = months.select("last", F.explode(_months(F.col("first"), F.col("last"))).alias("from_month"))
    spans = ends.select("from_month", F.explode(_months(F.col("from_month"), F.col("last"))).alias("to_month"))
    covered = spans.select("*", F.explode(_months(F.col("from_month"), F.col("to_month"))).alias("month"))
    merged = covered.join(monthly, "month", "left").groupBy("from_month", "to_month").agg(
        F.coalesce(F.sum("releases"), F.lit(0)).alias("releases"), F.hll_union_agg("destinations").alias("sketch"))
    return merged.select("from_month", "to_month", "releases",
                         F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("destinations"))
