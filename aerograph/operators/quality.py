"""Data-quality reports on the vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.schema import AIRPORT, ROUTE, VERTEX_COLUMNS


def label_counts(graph: PropertyGraph) -> DataFrame:
    """Rows per exact vertex label and per exact edge label."""
    v = graph.vertices.groupBy(F.col("labelV").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    e = graph.edges.groupBy(F.col("labelE").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return v.select(F.lit("vertex").alias("kind"), "label", "rows").unionByName(
        e.select(F.lit("edge").alias("kind"), "label", "rows")
    )


def canonical_label(c):
    """A label trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def label_spelling_variants(graph: PropertyGraph) -> DataFrame:
    """Labels that differ from their trimmed, lower-cased form."""
    counts = label_counts(graph)
    return counts.withColumn("canonical", canonical_label(F.col("label"))).where(
        F.col("label") != F.col("canonical")
    ).select("kind", "label", "canonical", "rows")


def type_label_mismatch(graph: PropertyGraph) -> DataFrame:
    """Vertex rows whose ``type`` differs exactly from ``labelV``."""
    return graph.vertices.where(F.col("type") != F.col("labelV")).groupBy("id", "type", "labelV").agg(
        F.count(F.lit(1)).alias("rows")
    )


def vertex_id_conflicts(graph: PropertyGraph) -> DataFrame:
    """Ids with several vertex rows: row count and number of distinct whole rows.

    Whole rows compare on all sixteen columns with NULL equal to NULL and NaN
    equal to NaN (Spark's grouping semantics).
    """
    cols = [n for n, _ in VERTEX_COLUMNS]
    variants = graph.vertices.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return variants.groupBy("id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants")
    ).where(F.col("rows") >= 2).select("id", F.col("rows").cast("long"), F.col("variants").cast("long"))


def dangling_edges(graph: PropertyGraph) -> DataFrame:
    """Edge rows whose source or target id has no vertex row, any label."""
    ids = graph.vertices.select("id").distinct()
    s = ids.select(F.col("id").alias("s_id"), F.lit(True).alias("s_ok"))
    d = ids.select(F.col("id").alias("d_id"), F.lit(True).alias("d_ok"))
    e = graph.edges.select("id", "src", "dst", "labelE")
    j = e.join(s, e.src == s.s_id, "left").join(d, e.dst == d.d_id, "left")
    missing = (
        F.when(F.col("s_ok").isNull() & F.col("d_ok").isNull(), "both")
        .when(F.col("s_ok").isNull(), "src")
        .when(F.col("d_ok").isNull(), "dst")
    )
    return j.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
        "id", "src", "dst", "labelE", "missing"
    )


def parallel_routes(graph: PropertyGraph) -> DataFrame:
    """(src, dst) pairs with two or more route rows, self-loops included.

    ``distinct_ids`` counts distinct edge ids; ``whole_copies`` is the number
    of rows minus the number of distinct whole rows.
    """
    routes = graph.edges.where(F.col("labelE") == ROUTE)
    whole = routes.groupBy("src", "dst", "id", "dist", "labelE").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = whole.groupBy("src", "dst").agg(
        F.sum("_n").alias("routes"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_pair.where(F.col("routes") >= 2).select(
        "src", "dst", F.col("routes").cast("long"), F.col("distinct_ids").cast("long"),
        (F.col("routes") - F.col("_distinct_rows")).cast("long").alias("whole_copies"),
    )


def coordinate_problems(graph: PropertyGraph) -> DataFrame:
    """Airport rows whose coordinates fail the south-west test for a non-location reason.

    One row per airport row and problem: ``null``, ``nan``, ``zero`` (0.0 or
    -0.0) or ``range`` (latitude outside -90..90, longitude outside -180..180).
    """
    def problem(col: str, limit: float):
        c = F.col(col)
        return (
            F.when(c.isNull(), "null")
            .when(F.isnan(c), "nan")
            .when(c == 0.0, "zero")
            .when((c < -limit) | (c > limit), "range")
        )

    airports = graph.vertices.where(F.col("labelV") == AIRPORT)
    cells = airports.select(
        "id",
        F.explode(F.array(
            F.struct(F.lit("lat").alias("column"), problem("lat", 90.0).alias("problem")),
            F.struct(F.lit("lon").alias("column"), problem("lon", 180.0).alias("problem")),
        )).alias("c"),
    )
    return cells.select("id", "c.column", "c.problem").where(F.col("problem").isNotNull())


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) stating what
# the data-quality reports return; the test-suite compares the DataFrames with it.
LABEL_COUNTS_SQL = """
SELECT 'vertex' AS kind, labelV AS label, COUNT(*) AS rows FROM vertices GROUP BY labelV
UNION ALL
SELECT 'edge', labelE, COUNT(*) FROM edges GROUP BY labelE
"""

LABEL_SPELLING_VARIANTS_SQL = """
SELECT kind, label, lower(trim(label)) AS canonical, rows FROM (""" + LABEL_COUNTS_SQL + """) t
WHERE label <> lower(trim(label))
"""

TYPE_LABEL_MISMATCH_SQL = """
SELECT id, type, labelV, COUNT(*) AS rows FROM vertices WHERE type <> labelV GROUP BY ALL
"""

VERTEX_ID_CONFLICTS_SQL = """
SELECT id, SUM(n) AS rows, COUNT(*) AS variants FROM (
  SELECT id, type, code, icao, "desc", region, runways, longest, elev, country, city, lat, lon,
         author, date, labelV, COUNT(*) AS n FROM vertices GROUP BY ALL) t
GROUP BY id HAVING SUM(n) >= 2
"""

DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM vertices)
SELECT e.id, e.src, e.dst, e.labelE,
       CASE WHEN s.id IS NULL AND d.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM edges e LEFT JOIN ids s ON s.id = e.src LEFT JOIN ids d ON d.id = e.dst
WHERE s.id IS NULL OR d.id IS NULL
"""

PARALLEL_ROUTES_SQL = """
SELECT src, dst, SUM(n) AS routes, COUNT(DISTINCT id) AS distinct_ids, SUM(n) - COUNT(*) AS whole_copies
FROM (SELECT src, dst, id, dist, labelE, COUNT(*) AS n FROM edges WHERE labelE = 'route' GROUP BY ALL) t
GROUP BY src, dst HAVING SUM(n) >= 2
"""

COORDINATE_PROBLEMS_SQL = """
WITH a AS (SELECT id, lat, lon FROM vertices WHERE labelV = 'airport'),
cells AS (
  SELECT id, 'lat' AS "column", lat AS v, 90.0 AS lim FROM a
  UNION ALL SELECT id, 'lon', lon, 180.0 FROM a)
SELECT id, "column",
       CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' WHEN v = 0 THEN 'zero' ELSE 'range' END AS problem
FROM cells WHERE v IS NULL OR isnan(v) OR v = 0 OR v < -lim OR v > lim
"""
