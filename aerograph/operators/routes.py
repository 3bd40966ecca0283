"""Itineraries to a hub: direct, one-stop and k-stop walks, and diagnostics.

A walk is origin -route-> ... -route-> destination over airport vertex rows
and route edge rows, with adjacent ids differing (self-loops never join a
walk) and non-adjacent vertices free to repeat.  Every vertex row and edge
row counts, so results are bags and are never deduplicated.

Walks to a hub are built backwards from the hub: the hub set is tiny and is
broadcast after a size check, so the edge table is never shuffled on the hub
key, which holds a large share of all routes.  Walks from south-west origins
are built forwards from the filtered origins.  Each further level joins the
walks with legs, routes that already carry the airport rows at their new end:
a join multiplies the walks, and their rows then needn't be shuffled again to
look up an airport.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions import south_west
from aerograph.graph import PropertyGraph
from aerograph.plans import bounded_broadcast
from aerograph.schema import DEFAULT_HUB

# Columns of the detailed walk rows produced by the walkers.
WALK_COLUMNS = [
    "hub", "originId", "originCode", "originCity", "originLatitude",
    "originLongitude", "originCountry", "stops", "route",
]


def _airport_rows(graph: PropertyGraph) -> DataFrame:
    return graph.airports().select(
        F.col("id").alias("v_id"), F.col("code").alias("v_code"), F.col("city").alias("v_city"),
        F.col("lat").alias("v_lat"), F.col("lon").alias("v_lon"),
        F.col("country").alias("v_country"),
    )


def _arcs(graph: PropertyGraph) -> DataFrame:
    """Route edges usable in a walk: self-loops removed."""
    return graph.routes().where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("a_src"), F.col("dst").alias("a_dst")
    )


def _walk_rows(matches: DataFrame) -> DataFrame:
    """Walks that start at an airport row and go on along ``tail``."""
    return matches.select(
        "hub", "stops",
        F.col("v_id").alias("originId"), F.col("v_code").alias("originCode"),
        F.col("v_city").alias("originCity"), F.col("v_lat").alias("originLatitude"),
        F.col("v_lon").alias("originLongitude"), F.col("v_country").alias("originCountry"),
        F.concat(F.array(F.col("v_code")), F.col("tail")).alias("route"),
    )


def walks_to_hubs(graph: PropertyGraph, hub_codes: Iterable[str] = (DEFAULT_HUB,),
                  max_routes: int = 2, min_routes: int = 1,
                  origin: Column | None = None) -> DataFrame:
    """Walks of ``min_routes`` to ``max_routes`` routes ending at a hub.

    Hubs are the airport rows whose code equals one of ``hub_codes`` exactly;
    ``hub`` is that code.  ``origin`` filters the first vertex row of the walk,
    written on the output columns (see :func:`south_west_origin`); Spark
    pushes it into the airport scan of the last level.  ``stops`` is the
    number of routes minus one and ``route`` the codes in travel order.
    """
    codes = sorted(set(hub_codes))
    airports = _airport_rows(graph)
    arcs = _arcs(graph)
    hubs = bounded_broadcast(
        airports.where(F.col("v_code").isin(codes)).select(
            F.col("v_id").alias("hub_id"), F.col("v_code").alias("hub")
        )
    )
    last_legs = arcs.join(hubs, arcs.a_dst == hubs.hub_id).select(
        F.col("a_src").alias("v_id"), "hub", F.array(F.col("hub")).alias("tail"), F.lit(0).alias("stops"),
    )
    walks = _walk_rows(last_legs.join(airports, "v_id"))
    legs = arcs.withColumnRenamed("a_src", "v_id").join(airports, "v_id")
    levels = []
    for n in range(1, max_routes + 1):
        if n > 1:
            onward = walks.select(
                F.col("originId").alias("a_dst"), "hub", F.col("route").alias("tail"), (F.col("stops") + 1).alias("stops"),
            )
            walks = _walk_rows(legs.join(onward, "a_dst"))
        if n >= min_routes:
            levels.append(walks if origin is None else walks.where(origin))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(*WALK_COLUMNS)


def walks_from_origins(graph: PropertyGraph, origin: Column, max_routes: int = 2,
                       min_routes: int = 1) -> DataFrame:
    """Walks of ``min_routes`` to ``max_routes`` routes from matching origins.

    ``origin`` filters the first airport row, written on the output columns
    (see :func:`south_west_origin`); any airport may be the destination.
    Output columns as :func:`walks_to_hubs`, with ``hub`` NULL.
    """
    airports = _airport_rows(graph)
    arcs = _arcs(graph)
    origins = airports.select(
        F.col("v_id").alias("originId"), F.col("v_code").alias("originCode"),
        F.col("v_city").alias("originCity"), F.col("v_lat").alias("originLatitude"),
        F.col("v_lon").alias("originLongitude"), F.col("v_country").alias("originCountry"),
    ).where(origin)
    legs = arcs.withColumnRenamed("a_dst", "v_id").join(airports.select("v_id", "v_code"), "v_id")
    walks = origins.select("*", F.col("originId").alias("a_src"), F.array(F.col("originCode")).alias("route"))
    levels = []
    for n in range(1, max_routes + 1):
        walks = walks.join(legs, "a_src").select(
            *origins.columns, F.col("v_id").alias("a_src"),
            F.concat(F.col("route"), F.array(F.col("v_code"))).alias("route"),
        )
        if n >= min_routes:
            levels.append(walks.withColumn("stops", F.lit(n - 1)))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.withColumn("hub", F.lit(None).cast("string")).select(*WALK_COLUMNS)


def south_west_origin() -> Column:
    """The south-west origin test on walk rows: latitude and longitude both < 0."""
    return south_west("originLatitude", "originLongitude")


_sw = south_west_origin


ITINERARY = ["originCode", "originCity", "route"]
DETAIL = ["originCode", "originCity", "originLatitude", "originLongitude", "route"]


def routes_to_hub(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Every direct and one-stop itinerary from a south-west airport to the hub.

    An origin with a direct route is listed again with each one-stop route:
    this is not a shortest-path query.
    """
    return walks_to_hubs(graph, [hub], max_routes=2, origin=_sw()).select(*ITINERARY)


def routes_to_hub_with_stops(graph: PropertyGraph, max_stops: int = 2,
                             hub: str = DEFAULT_HUB) -> DataFrame:
    """Itineraries from south-west airports to the hub with at most ``max_stops`` stops."""
    if max_stops < 0:
        raise ValueError("max_stops must be >= 0")
    return walks_to_hubs(graph, [hub], max_routes=max_stops + 1, origin=_sw()).select(
        "originCode", "originCity", F.col("stops").cast("int").alias("stops"), "route"
    )


def direct_routes(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Non-stop itineraries from south-west airports to the hub."""
    return walks_to_hubs(graph, [hub], max_routes=1, origin=_sw()).select(*ITINERARY)


def one_stop_routes(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Itineraries with exactly one stop from south-west airports to the hub."""
    return walks_to_hubs(graph, [hub], max_routes=2, min_routes=2, origin=_sw()).select(*ITINERARY)


def two_stop_routes(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Itineraries with exactly two stops from south-west airports to the hub."""
    return walks_to_hubs(graph, [hub], max_routes=3, min_routes=3, origin=_sw()).select(*ITINERARY)


def routes_to_hubs(graph: PropertyGraph, hubs: Iterable[str] = (DEFAULT_HUB,)) -> DataFrame:
    """Direct and one-stop itineraries to each of several hub codes at once."""
    return walks_to_hubs(graph, hubs, max_routes=2, origin=_sw()).select("hub", *ITINERARY)


def itinerary_counts(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """``id, direct, one_stop``: how many itineraries lead from one vertex row of an id to the hub.

    Itineraries are counted, not built: the routes into the hub are summed per
    airport, and those sums once more per airport with a route there.
    """
    arcs = _arcs(graph)
    airports = _airport_rows(graph)
    hubs = bounded_broadcast(airports.where(F.col("v_code") == hub).groupBy(F.col("v_id").alias("a_dst")).agg(
        F.count(F.lit(1)).alias("rows")))
    direct = arcs.join(hubs, "a_dst").groupBy(F.col("a_src").alias("id")).agg(F.sum("rows").alias("direct"))
    stops = direct.join(airports, direct.id == airports.v_id).groupBy(F.col("id").alias("a_dst")).agg(F.sum("direct").alias("ways"))
    one_stop = arcs.join(stops, "a_dst").groupBy(F.col("a_src").alias("id")).agg(F.sum("ways").alias("one_stop"))
    return direct.join(one_stop, "id", "full").fillna(0, ["direct", "one_stop"])


def _south_west_counts(graph: PropertyGraph, hub: str) -> DataFrame:
    """The itinerary counts of every south-west airport row that has any."""
    origins = graph.airports().where(south_west()).select("id", "country")
    return origins.join(itinerary_counts(graph, hub), "id")


def route_counts(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Direct, one-stop and total itinerary counts from south-west airports to the hub."""
    none = F.lit(0).cast("long")
    return _south_west_counts(graph, hub).agg(
        F.coalesce(F.sum("direct"), none).alias("direct"),
        F.coalesce(F.sum("one_stop"), none).alias("one_stop"),
        F.coalesce(F.sum(F.col("direct") + F.col("one_stop")), none).alias("total"),
    )


def hub_catchment_by_country(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Per origin country property: distinct origins and itineraries to the hub."""
    return _south_west_counts(graph, hub).groupBy("country").agg(
        F.countDistinct("id").alias("origins"),
        F.sum(F.col("direct") + F.col("one_stop")).alias("itineraries"),
    )


def direct_arrivals(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Non-stop routes into the hub from any airport, with origin coordinates."""
    return walks_to_hubs(graph, [hub], max_routes=1).select(*DETAIL)


def one_stop_arrivals(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """One-stop routes into the hub from any airport, with origin coordinates."""
    return walks_to_hubs(graph, [hub], max_routes=2, min_routes=2).select(*DETAIL)


def direct_departures(graph: PropertyGraph) -> DataFrame:
    """Non-stop routes from south-west airports to any airport."""
    return walks_from_origins(graph, _sw(), max_routes=1).select(*DETAIL)


def one_stop_departures(graph: PropertyGraph) -> DataFrame:
    """One-stop routes from south-west airports to any airport."""
    return walks_from_origins(graph, _sw(), max_routes=2, min_routes=2).select(*DETAIL)


def _found_by_both(arrivals: DataFrame, departures: DataFrame, hub: str) -> DataFrame:
    """Distinct rows of both diagnostics.

    Such a row starts in the south-west and ends at the hub, so each side first
    drops the rows that the other can't have; only the rest is shuffled.
    """
    return arrivals.where(_sw()).intersect(departures.where(F.element_at("route", -1) == hub))


def direct_intersection(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Distinct rows found both by the arrivals and the departures diagnostics.

    Both sides are derived independently on purpose: the result should equal
    the distinct direct south-west-to-hub routes.
    """
    return _found_by_both(direct_arrivals(graph, hub), direct_departures(graph), hub)


def one_stop_intersection(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """Distinct rows found both by the one-stop arrivals and departures."""
    return _found_by_both(one_stop_arrivals(graph, hub), one_stop_departures(graph), hub)


def destinations_per_origin(graph: PropertyGraph) -> DataFrame:
    """For each origin airport id, the ascending list of destination codes.

    Matches are routes between airports with different ids; NULL codes are
    left out and repeats kept.
    """
    from aerograph.operators.aggregates import collect_sorted

    airports = graph.airports()
    arcs = _arcs(graph)
    a = airports.select(F.col("id").alias("origin_id"))
    b = airports.select(F.col("id").alias("b_id"), F.col("code").alias("b_code"))
    matches = arcs.join(a, arcs.a_src == a.origin_id).join(b, arcs.a_dst == b.b_id)
    return collect_sorted(matches, ["origin_id"], "b_code", "destinations")


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) stating what
# the route queries return; the test-suite compares the DataFrames with it.
_ROUTE_SQL_BASE = """
WITH a AS (SELECT * FROM vertices WHERE labelV = 'airport'),
r AS (SELECT src, dst FROM edges WHERE labelE = 'route' AND src <> dst),
h AS (SELECT id, code FROM a WHERE code = 'SEA')
"""

DIRECT_ROUTES_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, [o.code, h.code] AS route
FROM r JOIN a o ON o.id = r.src JOIN h ON h.id = r.dst
WHERE o.lat < 0 AND o.lon < 0
"""

ONE_STOP_ROUTES_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, [o.code, s.code, h.code] AS route
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
JOIN r r2 ON r2.src = s.id JOIN h ON h.id = r2.dst
WHERE o.lat < 0 AND o.lon < 0
"""

ROUTES_TO_HUB_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, [o.code, h.code] AS route
FROM r JOIN a o ON o.id = r.src JOIN h ON h.id = r.dst
WHERE o.lat < 0 AND o.lon < 0
UNION ALL
SELECT o.code, o.city, [o.code, s.code, h.code]
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
JOIN r r2 ON r2.src = s.id JOIN h ON h.id = r2.dst
WHERE o.lat < 0 AND o.lon < 0
"""

TWO_STOP_ROUTES_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, [o.code, s1.code, s2.code, h.code] AS route
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s1 ON s1.id = r1.dst
JOIN r r2 ON r2.src = s1.id JOIN a s2 ON s2.id = r2.dst
JOIN r r3 ON r3.src = s2.id JOIN h ON h.id = r3.dst
WHERE o.lat < 0 AND o.lon < 0
"""

ROUTES_WITHIN_TWO_STOPS_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, 0 AS stops, [o.code, h.code] AS route
FROM r JOIN a o ON o.id = r.src JOIN h ON h.id = r.dst
WHERE o.lat < 0 AND o.lon < 0
UNION ALL
SELECT o.code, o.city, 1, [o.code, s.code, h.code]
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
JOIN r r2 ON r2.src = s.id JOIN h ON h.id = r2.dst
WHERE o.lat < 0 AND o.lon < 0
UNION ALL
SELECT o.code, o.city, 2, [o.code, s1.code, s2.code, h.code]
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s1 ON s1.id = r1.dst
JOIN r r2 ON r2.src = s1.id JOIN a s2 ON s2.id = r2.dst
JOIN r r3 ON r3.src = s2.id JOIN h ON h.id = r3.dst
WHERE o.lat < 0 AND o.lon < 0
"""

ROUTES_TO_SEA_HUBS_SQL = """
SELECT 'SEA' AS hub, originCode, originCity, route FROM (""" + ROUTES_TO_HUB_SQL + """) t
"""

ROUTE_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE len(route) = 2) AS direct,
       COUNT(*) FILTER (WHERE len(route) = 3) AS one_stop,
       COUNT(*) AS total
FROM (""" + ROUTES_TO_HUB_SQL + """) t
"""

HUB_CATCHMENT_SQL = _ROUTE_SQL_BASE + """,
m AS (
  SELECT o.id AS oid, o.country AS country
  FROM r JOIN a o ON o.id = r.src JOIN h ON h.id = r.dst
  WHERE o.lat < 0 AND o.lon < 0
  UNION ALL
  SELECT o.id, o.country
  FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
  JOIN r r2 ON r2.src = s.id JOIN h ON h.id = r2.dst
  WHERE o.lat < 0 AND o.lon < 0)
SELECT country, COUNT(DISTINCT oid) AS origins, COUNT(*) AS itineraries FROM m GROUP BY country
"""

DIRECT_ARRIVALS_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, o.lat AS originLatitude,
       o.lon AS originLongitude, [o.code, h.code] AS route
FROM r JOIN a o ON o.id = r.src JOIN h ON h.id = r.dst
"""

DIRECT_DEPARTURES_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, o.lat AS originLatitude,
       o.lon AS originLongitude, [o.code, d.code] AS route
FROM r JOIN a o ON o.id = r.src JOIN a d ON d.id = r.dst
WHERE o.lat < 0 AND o.lon < 0
"""

ONE_STOP_ARRIVALS_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, o.lat AS originLatitude,
       o.lon AS originLongitude, [o.code, s.code, h.code] AS route
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
JOIN r r2 ON r2.src = s.id JOIN h ON h.id = r2.dst
"""

ONE_STOP_DEPARTURES_SQL = _ROUTE_SQL_BASE + """
SELECT o.code AS originCode, o.city AS originCity, o.lat AS originLatitude,
       o.lon AS originLongitude, [o.code, s.code, d.code] AS route
FROM r r1 JOIN a o ON o.id = r1.src JOIN a s ON s.id = r1.dst
JOIN r r2 ON r2.src = s.id JOIN a d ON d.id = r2.dst
WHERE o.lat < 0 AND o.lon < 0
"""

DIRECT_INTERSECTION_SQL = (
    "SELECT * FROM (" + DIRECT_ARRIVALS_SQL + ") x INTERSECT SELECT * FROM ("
    + DIRECT_DEPARTURES_SQL + ") y"
)

ONE_STOP_INTERSECTION_SQL = (
    "SELECT * FROM (" + ONE_STOP_ARRIVALS_SQL + ") x INTERSECT SELECT * FROM ("
    + ONE_STOP_DEPARTURES_SQL + ") y"
)

DESTINATIONS_PER_ORIGIN_SQL = _ROUTE_SQL_BASE + """
SELECT o.id AS origin_id,
       COALESCE(list_sort(list(d.code) FILTER (WHERE d.code IS NOT NULL)), []::VARCHAR[]) AS destinations
FROM r JOIN a o ON o.id = r.src JOIN a d ON d.id = r.dst
GROUP BY o.id
"""
