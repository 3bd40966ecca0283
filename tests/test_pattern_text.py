"""Patterns as text, against the join functions and plain loops.  The small network is made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from aerograph.graph import PropertyGraph, read_graph_folder
from aerograph.operators.pattern_text import find_pattern, read_pattern
from tests.conftest import data_root

ENDS = [(1, 2), (2, 1), (2, 3), (2, 3), (3, 3), (3, 4), (4, 9)]


@pytest.fixture(scope="module")
def small(spark):
    airports = spark.createDataFrame([(i, "airport") for i in (1, 2, 3, 4, 4)], "id long, labelV string")
    edges = spark.createDataFrame([(n, a, b, "route") for n, (a, b) in enumerate(ENDS)], "id long, src long, dst long, labelE string")
    return PropertyGraph(airports, edges)


def _ids(matches):
    return Counter(tuple(r[c].id for c in sorted(matches.columns)) for r in matches.collect())


@pytest.mark.parametrize("pattern, expected", [
    ("(a)-[]->(b)", [(1, 2), (2, 1), (2, 3), (2, 3), (3, 3), (3, 4), (3, 4)]),
    ("(a)-[]->(b); !(b)-[]->(a)", [(2, 3), (2, 3), (3, 4), (3, 4)]),
    (" !( b )-[]->( a ) ;(a)-[]->(b);", [(2, 3), (2, 3), (3, 4), (3, 4)]),
    ("(a)-[]->(a)", [(3,)]),
    ("(a)-[]->(b); !(b)-[]->()", []),
    ("(a)-[e]->()", [(1, 0), (2, 1), (2, 2), (2, 3), (3, 4), (3, 5), (3, 5)]),
    ("(a)-[]->(b); (b)-[]->(a)", [(1, 2), (2, 1), (3, 3)]),
])
def test_small_patterns(small, pattern, expected):
    assert _ids(find_pattern(small, pattern)) == Counter(expected)


@pytest.mark.parametrize("pattern", ["", "(a)-(b)", "!(a)-[]->(b)", "(a)-[e]->(b); (b)-[e]->(c)", "(a)-[]->(b); !(a)-[x]->(b)", "(a)-[b]->(b)"])
def test_wrong_patterns_are_named(pattern):
    with pytest.raises(ValueError):
        read_pattern(pattern)


def test_parts_without_a_common_vertex(small):
    with pytest.raises(ValueError, match="share no vertex"):
        find_pattern(small, "(a)-[]->(b); (c)-[]->(d)")


def test_hop_and_converging_patterns(spark):
    """The patterns of the route and containment queries find what plain joins find."""
    graph = read_graph_folder(spark, os.path.join(data_root(), "odd"))
    routes = PropertyGraph(graph.airports(), graph.routes())
    two = find_pattern(routes, "(a)-[]->(b); (b)-[]->(c)", {"c": "code = 'SEA'"})
    ids = routes.vertices.select("id")
    first, second = (routes.edges.select("src", "dst").toDF(*names) for names in (("a", "b"), ("b", "c")))
    hubs = routes.vertices.where("code = 'SEA'").select("id")
    plain = first.join(second, "b").join(ids.toDF("a"), "a").join(ids.toDF("b"), "b").join(hubs.toDF("c"), "c")
    assert two.count() == plain.count() > 1000
    contains = PropertyGraph(graph.vertices, graph.edges.where("labelE = 'contains'"))
    met = find_pattern(contains, "(a)-[]->(c); (b)-[]->(c)", {"a": "labelV = 'continent'", "b": "labelV = 'country'", "c": "labelV = 'airport'"})
    swapped = find_pattern(contains, "(b)-[]->(c); (a)-[]->(c)", {"a": "labelV = 'continent'", "b": "labelV = 'country'", "c": "labelV = 'airport'"})
    assert _ids(met.select("a", "b", "c")) == _ids(swapped.select("a", "b", "c")) and met.count() > 100
