"""Number rules, strict loading and repeated containment rows, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerograph.graph import PropertyGraph
from aerograph.operators.components import component_labels
from aerograph.operators.hierarchy import approx_elevation_quantiles, country_property_mismatch
from aerograph.sources.graphml import number, require_valid


def _graph(spark):
    vertices = spark.createDataFrame(
        [(1, "continent", "SA", None, None), (1, "continent", "SA", None, None), (2, "country", None, None, None),
         (10, "airport", "AAA", 5, None), (11, "airport", "BBB", 9, "US")],
        "id long, labelV string, code string, elev int, country string").withColumn("desc", F.lit("name"))
    edges = spark.createDataFrame([(1, 1, 10, "contains"), (2, 1, 11, "contains"), (3, 2, 10, "contains"),
                                   (4, 2, 11, "contains")], "id long, src long, dst long, labelE string")
    return PropertyGraph(vertices, edges)


def test_repeated_continent_counts_once(spark):
    assert [tuple(r) for r in approx_elevation_quantiles(_graph(spark)).collect()] == [("SA", 2, 5, 9)]


def test_null_country_code_differs_from_a_code_only(spark):
    assert [tuple(r) for r in country_property_mismatch(_graph(spark)).collect()] == [(11, "US", None)]


def test_decimal_numbers(spark):
    texts = ["1.5d", "2f", "0x1p3", "12.5 N", "", " 1.5 ", "-2", "1e3", ".5", "NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t"), "double")).collect()
    assert [r[0] for r in rows[:9]] == [None] * 5 + [1.5, -2.0, 1000.0, 0.5]
    assert rows[9][0] != rows[9][0]


def test_strict_loading_raises(spark):
    bad = spark.createDataFrame([("a.graphml", "lat")], "file string, field string")
    with pytest.raises(ValueError, match="lat"):
        require_valid(bad)
    require_valid(bad.limit(0))


def test_components_of_chain_star_and_pair(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(201, 200), (300, 300), (None, 1)]
    rows = component_labels(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert {r.id: r.component for r in rows} == want and len(rows) == len(want)
