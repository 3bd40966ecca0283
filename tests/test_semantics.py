"""Small hand-built graphs for the semantic rules of the route and elevation queries.

All codes, cities and coordinates below are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest

from aerograph.graph import PropertyGraph
from aerograph.operators import hierarchy, routes
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA


def airport(i, code, lat=-1.0, lon=-1.0, city=None, elev=None, label="airport", type_=None):
    return (i, type_ or label, code, None, None, None, None, None, elev, None, city, lat, lon, None, None, label)


def place(i, code, label, name=None):
    return (i, label, code, None, name, None, None, None, None, None, None, None, None, None, None, label)


def graph(spark, vertices, edges):
    v = spark.createDataFrame(vertices, VERTEX_SCHEMA)
    e = spark.createDataFrame([(7, s, d, None, lab) for s, d, lab in edges], EDGE_SCHEMA)
    return PropertyGraph(v, e)


def bag(df, col):
    return Counter(tuple(r[col]) if isinstance(r[col], list) else r[col] for r in df.collect())


def test_parallel_edges_multiply_and_intersection_is_distinct(spark):
    g = graph(spark, [airport(1, "A"), airport(2, "B", lat=5.0), airport(3, "SEA", lat=5.0)],
              [(1, 2, "route")] * 2 + [(2, 3, "route")] * 3)
    assert bag(routes.one_stop_routes(g), "route") == Counter({("A", "B", "SEA"): 6})
    assert routes.one_stop_intersection(g).count() == 1


def test_round_trip_from_the_hub(spark):
    g = graph(spark, [airport(1, "SEA"), airport(2, "X", lat=10.0)],
              [(1, 2, "route"), (2, 1, "route"), (1, 1, "route")])
    assert bag(routes.routes_to_hub(g), "route") == Counter({("SEA", "X", "SEA"): 1})


@pytest.mark.parametrize("lat", [0.0, -0.0, math.nan, None])
def test_origin_coordinates_that_fail(spark, lat):
    g = graph(spark, [airport(1, "A", lat=lat), airport(2, "SEA", lat=5.0)], [(1, 2, "route")])
    assert routes.routes_to_hub(g).count() == 0


def test_stop_must_be_an_airport_and_labels_are_exact(spark):
    g = graph(spark, [airport(1, "A"), place(2, "CC", "country"), airport(3, "SEA", lat=5.0),
                      airport(4, "B", label="Airport"), airport(5, "C", type_="heliport")],
              [(1, 2, "route"), (2, 3, "route"), (4, 3, "route"), (5, 3, "route"), (1, 3, "ROUTE")])
    assert bag(routes.routes_to_hub(g), "route") == Counter({("C", "SEA"): 1})


def test_direct_origin_listed_again_and_two_hubs(spark):
    g = graph(spark, [airport(1, "A"), airport(2, "B", lat=5.0), airport(3, "SEA", lat=5.0),
                      airport(4, "SEA", lat=6.0)],
              [(1, 3, "route"), (1, 2, "route"), (2, 4, "route"), (9, 3, "route")])
    assert bag(routes.routes_to_hub(g), "route") == Counter({("A", "SEA"): 1, ("A", "B", "SEA"): 1})


def test_null_codes_print_in_route(spark):
    g = graph(spark, [airport(1, "A", city=None), airport(2, None, lat=5.0), airport(3, "SEA", lat=5.0)],
              [(1, 2, "route"), (2, 3, "route")])
    rows = routes.routes_to_hub(g).collect()
    assert [r["route"] for r in rows] == [["A", None, "SEA"]]


def test_elevation_groups(spark):
    vs = [place(10, "NA", "continent", "North"), place(11, "EU", "continent", "Europe"),
          place(20, "US", "country", "States"), place(21, "XX", "country", "Empty"),
          airport(1, "A", elev=30), airport(2, "B", elev=10), airport(3, "C", elev=None),
          airport(4, "D", elev=5), airport(5, "E", elev=None), airport(6, "F", elev=7)]
    es = [(10, 1, "contains"), (20, 1, "contains"), (10, 2, "contains"), (20, 2, "contains"),
          (20, 2, "contains"), (10, 3, "contains"), (20, 3, "contains"), (11, 4, "contains"),
          (20, 4, "contains"), (10, 5, "contains"), (21, 5, "contains"), (20, 6, "contains")]
    rows = hierarchy.elevations_by_country(graph(spark, vs, es)).collect()
    got = [(r["continentCode"], r["countryCode"], r["airportElevations"]) for r in rows]
    assert got == [("EU", "US", [5]), ("NA", "US", [10, 10, 30]), ("NA", "XX", [])]
    orphans = {r["id"]: (r["has_country"], r["has_continent"])
               for r in hierarchy.orphan_airports(graph(spark, vs, es)).collect()}
    assert orphans == {6: (True, False)}
