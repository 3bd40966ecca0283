"""Graph patterns as equi-joins: one hop, two hops, converging edges.

Every vertex role and every edge gets its own projection, because all of
these are self-joins.  Each matching vertex row and edge row counts, so the
results are bags: parallel edges and repeated vertex rows multiply matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.schema import CONTAINS


def _role(vertices: DataFrame, role: str, *fields: str) -> DataFrame:
    """Project a vertex table to ``<role>_<field>`` columns."""
    return vertices.select(*[F.col(f).alias(f"{role}_{f}") for f in ("id", *fields)])


def match_one_hop(graph: PropertyGraph) -> DataFrame:
    """Every route between two airports, with both ends; self-loops kept."""
    airports = graph.airports()
    routes = graph.routes().select("src", "dst", "dist")
    a = _role(airports, "a", "code")
    b = _role(airports, "b", "code")
    return (
        routes.join(a, routes.src == a.a_id)
        .join(b, routes.dst == b.b_id)
        .select("a_id", "a_code", "b_id", "b_code", "dist")
    )


def match_two_hop(graph: PropertyGraph) -> DataFrame:
    """Every pair of consecutive routes a -> b -> c over airports.

    No inequality applies, so self-loops and a = c are kept.  The first leg
    carries b's vertex rows; the second leg only c's, so each b row counts
    once per match.
    """
    airports = graph.airports()
    routes = graph.routes()
    a = _role(airports, "a", "code")
    b = _role(airports, "b", "code")
    c = _role(airports, "c", "code")
    r1 = routes.select(F.col("src").alias("r1_src"), F.col("dst").alias("r1_dst"))
    r2 = routes.select(F.col("src").alias("r2_src"), F.col("dst").alias("r2_dst"))
    leg1 = r1.join(a, r1.r1_src == a.a_id).join(b, r1.r1_dst == b.b_id)
    leg2 = r2.join(c, r2.r2_dst == c.c_id)
    return leg1.join(leg2, leg1.b_id == leg2.r2_src).select(
        "a_id", "a_code", "b_id", "b_code", "c_id", "c_code"
    )


def match_converging(graph: PropertyGraph, edge_label: str = CONTAINS) -> DataFrame:
    """Every ordered pair of ``edge_label`` edges into one vertex.

    An edge pairs with itself too.  Both parents and the child must have
    vertex rows; no label filter applies to vertices.
    """
    v = graph.vertices
    e = graph.edges.where(F.col("labelE") == edge_label).select("src", "dst")
    a = _role(v, "a", "code")
    b = _role(v, "b", "code")
    c = _role(v, "c", "code", "labelV")
    left = e.join(a, e.src == a.a_id).select(F.col("dst").alias("l_dst"), "a_id", "a_code")
    right = e.join(b, e.src == b.b_id).select(F.col("dst").alias("r_dst"), "b_id", "b_code")
    pairs = left.join(right, left.l_dst == right.r_dst)
    return pairs.join(c, pairs.l_dst == c.c_id).select(
        "a_id", "a_code", "b_id", "b_code", "c_id", "c_code", F.col("c_labelV").alias("c_label")
    )


def induced_subgraph_edges(graph: PropertyGraph, predicate=None) -> DataFrame:
    """Edges whose two ends both have a vertex row satisfying ``predicate``.

    The default predicate is ``labelV`` exactly ``airport``.  Edge rows keep
    their multiplicity whatever the number of vertex rows per id.
    """
    if predicate is None:
        predicate = F.col("labelV") == "airport"
    return graph.filter_vertices(predicate).edges


# Result SQL (DuckDB dialect, views ``vertices`` and ``edges``) stating what
# the pattern matchers return; the test-suite compares the DataFrames with it.
MATCH_ONE_HOP_SQL = """
WITH a AS (SELECT id, code FROM vertices WHERE labelV = 'airport')
SELECT x.id AS a_id, x.code AS a_code, y.id AS b_id, y.code AS b_code, e.dist
FROM edges e JOIN a x ON x.id = e.src JOIN a y ON y.id = e.dst WHERE e.labelE = 'route'
"""

MATCH_TWO_HOP_SQL = """
WITH a AS (SELECT id, code FROM vertices WHERE labelV = 'airport'),
r AS (SELECT src, dst FROM edges WHERE labelE = 'route')
SELECT x.id AS a_id, x.code AS a_code, y.id AS b_id, y.code AS b_code, z.id AS c_id, z.code AS c_code
FROM r r1 JOIN a x ON x.id = r1.src JOIN a y ON y.id = r1.dst
JOIN r r2 ON r2.src = y.id JOIN a z ON z.id = r2.dst
"""

MATCH_CONVERGING_SQL = """
WITH c AS (SELECT src, dst FROM edges WHERE labelE = 'contains')
SELECT a.id AS a_id, a.code AS a_code, b.id AS b_id, b.code AS b_code,
       v.id AS c_id, v.code AS c_code, v.labelV AS c_label
FROM c e1 JOIN c e2 ON e1.dst = e2.dst
JOIN vertices a ON a.id = e1.src JOIN vertices b ON b.id = e2.src JOIN vertices v ON v.id = e1.dst
"""

INDUCED_SUBGRAPH_SQL = """
WITH k AS (SELECT DISTINCT id FROM vertices WHERE labelV = 'airport')
SELECT * FROM edges WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)
"""
