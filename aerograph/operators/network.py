"""The airport route network and its degree-based summaries.

The route network has one node per id with an ``airport`` vertex row and one
arc per ``route`` edge row whose two ends are such ids.  Parallel and
repeated edge rows are separate arcs; repeated vertex rows do not add nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions import haversine_miles
from aerograph.graph import PropertyGraph
from aerograph.plans import deal

def route_nodes(graph: PropertyGraph) -> DataFrame:
    """Distinct airport ids, column ``id``."""
    return graph.airports().select("id").distinct()


def route_arcs(graph: PropertyGraph) -> DataFrame:
    """Route edge rows between two airport ids: ``id, src, dst, dist``.

    The end checks are semi-joins that hash the airports, so the arcs are never
    sorted and a task's memory doesn't grow with a hub's arcs.  The targets
    come first: the arcs are then dealt anew by source, so adaptive execution
    may split a hub's arcs, and later groupings by source and target start from
    even partitions.
    """
    nodes = route_nodes(graph).hint("shuffle_hash")
    return (
        graph.routes()
        .join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .join(nodes.withColumnRenamed("id", "src"), "src", "left_semi")
        .select("id", "src", "dst", "dist")
    )


def route_arcs_by_ends(graph: PropertyGraph) -> DataFrame:
    """The rows of :func:`route_arcs`, dealt by source and target for grouping by both.

    Dealt by source alone, all arcs of a hub would be grouped in one task.
    """
    return deal(route_arcs(graph), graph.edges.count(), "src", "dst")


def airport_degrees(graph: PropertyGraph) -> DataFrame:
    """Outgoing and incoming arc counts of every node, zero included.

    Each arc contributes one out to its source and one in to its target (a
    self-loop gives both to one node), each airport row nothing.  So one
    aggregation finds both counts and the nodes without arcs.  A task counts
    the arcs that it holds before they are shuffled, under up to two ids each,
    so they are dealt over tasks of bounded size.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    ends = route_arcs_by_ends(graph).select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), one.alias("o"), none.alias("i")),
        F.struct(F.col("dst").alias("id"), none.alias("o"), one.alias("i")),
    )))
    airports = graph.airports().select("id", none.alias("o"), none.alias("i"))
    return ends.unionByName(airports).groupBy("id").agg(F.sum("o").alias("out_routes"), F.sum("i").alias("in_routes"))


def top_hubs_by_degree(graph: PropertyGraph, n: int = 20) -> DataFrame:
    """The ``n`` nodes with the most incoming arcs, ties by smaller id.

    Planned as a top-k; the ranking window runs over those ``n`` rows only.
    """
    top = airport_degrees(graph).orderBy(F.col("in_routes").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("in_routes").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "in_routes")


def approx_distinct_destinations(graph: PropertyGraph, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct destination count per origin ``country`` property.

    Each arc counts under every distinct country value of its source's rows
    (NULL is a value).  HyperLogLog sketches merge map-side, so a country
    with most of the arcs costs one sketch, not one task of rows.
    """
    arcs = route_arcs(graph).select("src", "dst")
    countries = graph.airports().select(F.col("id").alias("c_id"), "country").distinct()
    return arcs.join(countries, arcs.src == countries.c_id).groupBy("country").agg(
        F.approx_count_distinct("dst", rsd).cast("long").alias("destinations")
    )


def return_route_pairs(graph: PropertyGraph) -> DataFrame:
    """Airport pairs with routes both ways and the number of route rows each way."""
    arcs = route_arcs(graph).where(F.col("src") != F.col("dst"))
    low = F.least("src", "dst")
    high = F.greatest("src", "dst")
    counts = arcs.groupBy(low.alias("low_id"), high.alias("high_id")).agg(
        F.count_if(F.col("src") < F.col("dst")).alias("forward"),
        F.count_if(F.col("src") > F.col("dst")).alias("backward"),
    )
    return counts.where((F.col("forward") > 0) & (F.col("backward") > 0))


def route_distance_check(graph: PropertyGraph, radius_miles: float = 3958.8) -> DataFrame:
    """Routes whose stored distance disagrees with the great-circle distance.

    Flags |dist - great_circle| > max(25, 0.1 * great_circle).  Each airport
    row at either end counts; ends without usable coordinates are skipped.
    """
    coords = graph.airports().where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~F.isnan("lat") & ~F.isnan("lon")
    ).select("id", "lat", "lon")
    a = coords.select(F.col("id").alias("a_id"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    b = coords.select(F.col("id").alias("b_id"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    routes = graph.routes().where(F.col("dist").isNotNull()).select("id", "src", "dst", "dist")
    m = routes.join(a, routes.src == a.a_id).join(b, routes.dst == b.b_id)
    gc = haversine_miles(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), radius_miles)
    m = m.withColumn("great_circle", gc)
    bad = F.abs(F.col("dist") - F.col("great_circle")) > F.greatest(F.lit(25.0), F.col("great_circle") * 0.1)
    return m.where(bad).select("id", "src", "dst", "dist", "great_circle")


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) stating what
# the network summaries return; the test-suite compares the DataFrames with it.
_ARCS_SQL = """
WITH n AS (SELECT DISTINCT id FROM vertices WHERE labelV = 'airport'),
arcs AS (SELECT e.* FROM edges e WHERE e.labelE = 'route'
         AND e.src IN (SELECT id FROM n) AND e.dst IN (SELECT id FROM n))
"""

AIRPORT_DEGREES_SQL = _ARCS_SQL + """
SELECT n.id,
       (SELECT COUNT(*) FROM arcs WHERE arcs.src = n.id) AS out_routes,
       (SELECT COUNT(*) FROM arcs WHERE arcs.dst = n.id) AS in_routes
FROM n
"""

TOP_HUBS_BY_DEGREE_SQL = _ARCS_SQL + """,
d AS (SELECT n.id, (SELECT COUNT(*) FROM arcs WHERE arcs.dst = n.id) AS in_routes FROM n)
SELECT CAST(row_number() OVER (ORDER BY in_routes DESC, id) AS INTEGER) AS rank, id, in_routes
FROM d ORDER BY in_routes DESC, id LIMIT 20
"""

RETURN_ROUTE_PAIRS_SQL = _ARCS_SQL + """
SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id,
       COUNT(*) FILTER (WHERE src < dst) AS forward, COUNT(*) FILTER (WHERE src > dst) AS backward
FROM arcs WHERE src <> dst GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE src < dst) > 0 AND COUNT(*) FILTER (WHERE src > dst) > 0
"""

ROUTE_DISTANCE_CHECK_SQL = """
WITH p AS (SELECT id, lat, lon FROM vertices WHERE labelV = 'airport'
           AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
m AS (
  SELECT e.id, e.src, e.dst, e.dist,
         2 * 3958.8 * asin(sqrt(least(1.0,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS great_circle
  FROM edges e JOIN p a ON a.id = e.src JOIN p b ON b.id = e.dst
  WHERE e.labelE = 'route' AND e.dist IS NOT NULL)
SELECT * FROM m WHERE abs(dist - great_circle) > greatest(25, 0.1 * great_circle)
"""
