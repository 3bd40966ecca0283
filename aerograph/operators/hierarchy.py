"""Containment queries: airports inside countries and continents.

Containment edges (label ``contains``) run from a country or continent vertex
to an airport.  No edge links a continent to a country; they meet only in a
shared airport.  The parent sets are small dimensions, broadcast after a size
check, so the edge table is never shuffled on a parent id (one continent
holds a large share of all containment edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.aggregates import collect_sorted
from aerograph.plans import bounded_broadcast
from aerograph.schema import CONTAINS, CONTINENT, COUNTRY


def _contains(graph: PropertyGraph) -> DataFrame:
    return graph.edges.where(F.col("labelE") == CONTAINS).select("src", "dst")


def parent_edges(graph: PropertyGraph, label: str, prefix: str) -> DataFrame:
    """Containment edge rows from vertex rows labelled ``label``.

    One row per (edge row, parent vertex row): ``child_id``, ``<prefix>Code``
    and ``<prefix>Name``.
    """
    parents = bounded_broadcast(
        graph.vertices.where(F.col("labelV") == label).select(
            F.col("id").alias("p_id"), F.col("code").alias(f"{prefix}Code"),
            F.col("desc").alias(f"{prefix}Name"),
        )
    )
    c = _contains(graph)
    return c.join(parents, c.src == parents.p_id).select(
        F.col("dst").alias("child_id"), f"{prefix}Code", f"{prefix}Name"
    )


def elevation_matches(graph: PropertyGraph, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (airport row, continent edge and row, country edge and row).

    A doubled edge repeats the airport, an airport under two continents
    appears under both, and an airport lacking either parent is absent.
    Columns: ``keep`` (airport columns passed through), continentCode,
    continentName, countryCode, countryName, airportElevation.
    """
    airports = graph.airports().select(
        *keep, F.col("id").alias("a_id"), F.col("elev").alias("airportElevation"))
    continents = parent_edges(graph, CONTINENT, "continent").withColumnRenamed("child_id", "k_id")
    countries = parent_edges(graph, COUNTRY, "country").withColumnRenamed("child_id", "y_id")
    return (
        airports.join(continents, airports.a_id == continents.k_id)
        .join(countries, airports.a_id == countries.y_id)
        .select(*keep, "continentCode", "continentName", "countryCode", "countryName", "airportElevation")
    )


def elevations_by_country(graph: PropertyGraph) -> DataFrame:
    """For each continent and country, the ascending list of airport elevations.

    Groups are keyed by codes and names, not ids (NULL is a value).  The list
    keeps duplicates and drops NULLs; an all-NULL group has an empty list.
    Rows are ordered by continent code, then country code.
    """
    keys = ["continentCode", "continentName", "countryCode", "countryName"]
    grouped = collect_sorted(elevation_matches(graph), keys, "airportElevation", "airportElevations")
    return grouped.orderBy("continentCode", "countryCode")


def airport_elevations(graph: PropertyGraph) -> DataFrame:
    """Every match before grouping, NULL elevations kept, globally sorted."""
    return elevation_matches(graph).select(
        "continentCode", "countryCode", "airportElevation"
    ).orderBy("continentCode", "countryCode", "airportElevation")


def elevation_preview(graph: PropertyGraph, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`airport_elevations` (planned as a top-k)."""
    return airport_elevations(graph).limit(n)


def country_elevation_stats(graph: PropertyGraph) -> DataFrame:
    """Counts, minimum, maximum and mean elevation per continent and country code."""
    return elevation_matches(graph).groupBy("continentCode", "countryCode").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("airportElevation").alias("with_elev"),
        F.min("airportElevation").alias("min_elev"),
        F.max("airportElevation").alias("max_elev"),
        F.avg("airportElevation").alias("mean_elev"),
    )


def approx_elevation_quantiles(graph: PropertyGraph, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of elevation per continent code.

    Values are the elevations of airports under each continent containment
    edge (NULLs dropped, repeats kept; a continent row that repeats counts
    once).  ``percentile_approx`` merges
    partial sketches, so a continent holding most airports costs no more
    than a small one; its rank error is at most ``1 / accuracy``.
    """
    airports = graph.airports().select(F.col("id").alias("a_id"), "elev")
    codes = graph.vertices.where(F.col("labelV") == CONTINENT).select(
        F.col("id").alias("c_id"), F.col("code").alias("continentCode")
    ).distinct()
    edges = _contains(graph)
    continents = edges.join(bounded_broadcast(codes), edges.src == codes.c_id)
    vals = continents.join(airports, continents.dst == airports.a_id).where(F.col("elev").isNotNull())
    q = F.percentile_approx("elev", [0.5, 0.9], accuracy)
    return vals.groupBy("continentCode").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "continentCode", "n", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def orphan_airports(graph: PropertyGraph) -> DataFrame:
    """Airport ids lacking a country or a continent containment edge.

    Parent kinds are resolved per parent id (an id may carry rows of both
    kinds), then one aggregation over the containment edges gives both
    flags per child id.
    """
    kinds = bounded_broadcast(
        graph.vertices.where(F.col("labelV").isin(COUNTRY, CONTINENT)).groupBy(
            F.col("id").alias("p_id")
        ).agg(
            F.bool_or(F.col("labelV") == COUNTRY).alias("is_country"),
            F.bool_or(F.col("labelV") == CONTINENT).alias("is_continent"),
        )
    )
    c = _contains(graph)
    flags = c.join(kinds, c.src == kinds.p_id).groupBy(F.col("dst").alias("f_id")).agg(
        F.bool_or("is_country").alias("f_country"), F.bool_or("is_continent").alias("f_continent"),
    )
    ids = graph.airports().select("id").distinct()
    joined = ids.join(flags, ids.id == flags.f_id, "left").select(
        "id",
        F.coalesce(F.col("f_country"), F.lit(False)).alias("has_country"),
        F.coalesce(F.col("f_continent"), F.lit(False)).alias("has_continent"),
    )
    return joined.where(~(F.col("has_country") & F.col("has_continent")))


def country_property_mismatch(graph: PropertyGraph) -> DataFrame:
    """Airports whose ``country`` property differs from a containing country's code; NULL differs from any code."""
    countries = parent_edges(graph, COUNTRY, "edge")
    airports = graph.airports().select(F.col("id").alias("airport_id"), F.col("country").alias("property_country"))
    pairs = countries.join(airports, countries.child_id == airports.airport_id)
    return pairs.where(
        ~F.col("property_country").eqNullSafe(F.col("edgeCode"))
    ).select("airport_id", "property_country", F.col("edgeCode").alias("edge_country")).distinct()


def country_route_matrix(graph: PropertyGraph) -> DataFrame:
    """Number of routes between each pair of countries, by containment edges.

    Each route, membership of its source and membership of its target give
    one match.  Routes are first counted per (source country, target id)
    after joining on the source, so the join on the target, where the hub
    concentrates routes, sees one row per source country instead of one per
    route.
    """
    members = parent_edges(graph, COUNTRY, "m").groupBy("child_id", "mCode").agg(
        F.count(F.lit(1)).alias("m_n")
    )
    routes = graph.routes().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("r_n"))
    src_side = members.select(F.col("child_id").alias("s_id"), F.col("mCode").alias("origin_country"),
                              F.col("m_n").alias("s_n"))
    dst_side = members.select(F.col("child_id").alias("d_id"), F.col("mCode").alias("dest_country"),
                              F.col("m_n").alias("d_n"))
    by_origin = routes.join(src_side, routes.src == src_side.s_id).groupBy("origin_country", "dst").agg(
        F.sum(F.col("r_n") * F.col("s_n")).alias("o_n")
    )
    return by_origin.join(dst_side, by_origin.dst == dst_side.d_id).groupBy(
        "origin_country", "dest_country"
    ).agg(F.sum(F.col("o_n") * F.col("d_n")).cast("long").alias("routes"))


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) stating what
# the containment queries return; the test-suite compares the DataFrames with it.
_MATCHES_SQL = """
WITH c AS (SELECT src, dst FROM edges WHERE labelE = 'contains'),
m AS (
  SELECT ct.code AS continentCode, ct."desc" AS continentName, co.code AS countryCode,
         co."desc" AS countryName, ap.elev AS airportElevation
  FROM vertices ap
  JOIN c e1 ON e1.dst = ap.id JOIN vertices ct ON ct.id = e1.src AND ct.labelV = 'continent'
  JOIN c e2 ON e2.dst = ap.id JOIN vertices co ON co.id = e2.src AND co.labelV = 'country'
  WHERE ap.labelV = 'airport')
"""

ELEVATIONS_BY_COUNTRY_SQL = _MATCHES_SQL + """
SELECT continentCode, continentName, countryCode, countryName,
       COALESCE(list_sort(list(airportElevation) FILTER (WHERE airportElevation IS NOT NULL)), []::INTEGER[])
         AS airportElevations
FROM m GROUP BY ALL ORDER BY continentCode NULLS FIRST, countryCode NULLS FIRST
"""

AIRPORT_ELEVATIONS_SQL = _MATCHES_SQL + """
SELECT continentCode, countryCode, airportElevation FROM m
ORDER BY continentCode NULLS FIRST, countryCode NULLS FIRST, airportElevation NULLS FIRST
"""

ELEVATION_PREVIEW_SQL = AIRPORT_ELEVATIONS_SQL + " LIMIT 20"

COUNTRY_ELEVATION_STATS_SQL = _MATCHES_SQL + """
SELECT continentCode, countryCode, COUNT(*) AS matches, COUNT(airportElevation) AS with_elev,
       MIN(airportElevation) AS min_elev, MAX(airportElevation) AS max_elev,
       AVG(airportElevation) AS mean_elev
FROM m GROUP BY continentCode, countryCode
"""

ORPHAN_AIRPORTS_SQL = """
WITH c AS (SELECT src, dst FROM edges WHERE labelE = 'contains'),
ap AS (SELECT DISTINCT id FROM vertices WHERE labelV = 'airport'),
hc AS (SELECT DISTINCT c.dst AS id FROM c WHERE c.src IN (SELECT id FROM vertices WHERE labelV = 'country')),
hk AS (SELECT DISTINCT c.dst AS id FROM c WHERE c.src IN (SELECT id FROM vertices WHERE labelV = 'continent'))
SELECT ap.id, hc.id IS NOT NULL AS has_country, hk.id IS NOT NULL AS has_continent
FROM ap LEFT JOIN hc ON hc.id = ap.id LEFT JOIN hk ON hk.id = ap.id
WHERE hc.id IS NULL OR hk.id IS NULL
"""

COUNTRY_PROPERTY_MISMATCH_SQL = """
SELECT DISTINCT ap.id AS airport_id, ap.country AS property_country, co.code AS edge_country
FROM edges e JOIN vertices co ON co.id = e.src AND co.labelV = 'country'
JOIN vertices ap ON ap.id = e.dst AND ap.labelV = 'airport'
WHERE e.labelE = 'contains' AND ap.country IS DISTINCT FROM co.code
"""

COUNTRY_ROUTE_MATRIX_SQL = """
WITH mem AS (
  SELECT e.dst AS member, co.code AS code FROM edges e
  JOIN vertices co ON co.id = e.src AND co.labelV = 'country' WHERE e.labelE = 'contains')
SELECT s.code AS origin_country, d.code AS dest_country, COUNT(*) AS routes
FROM edges r JOIN mem s ON s.member = r.src JOIN mem d ON d.member = r.dst
WHERE r.labelE = 'route'
GROUP BY ALL
"""
