"""Plan checks: filters reach the scan, columns are pruned, no Cartesian product or Python UDF."""

from __future__ import annotations

import re

import pytest

from aerograph import queries as q
from aerograph.graph import read_graph_folder
from aerograph.graph_tables import split_graph
from aerograph.operators.distance_model import route_features
from aerograph.operators.network import airport_degrees, route_arcs, route_arcs_by_ends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_plan(spark, sf_small):
    plan = _plan(q.routes_to_hub(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(labelV), EqualTo(labelV,airport)" in plan
    # The airport scan reads only the columns the query uses.
    assert "icao" not in plan and "runways" not in plan


def test_elevation_plan(spark, sf_small):
    plan = _plan(q.elevations_by_country(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "EqualTo(labelE,contains)" in plan


def test_departures_push_origin_filter(spark, sf_small):
    plan = _plan(q.one_stop_departures(spark, sf_small))
    assert "LessThan(lat,0.0)" in plan and "LessThan(lon,0.0)" in plan


def test_itineraries_are_counted_without_being_built(spark, sf_small):
    for query in (q.route_counts, q.hub_catchment_by_country):
        plan = _plan(query(spark, sf_small))
        assert "Union" not in plan and "array(" not in plan and "city" not in plan


def test_a_hub_does_not_gather_its_routes_in_one_task(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = route_arcs(read_graph_folder(spark, sf_small)).select("src", "dst").distinct()
        plan = _plan(pairs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    # The last shuffle, on top of the plan, deals the pairs by source.
    assert plan.split("hashpartitioning(")[1].startswith("src")


def test_published_tables_come_from_rows_counted_once(spark, sf_small):
    assert all("Exchange" not in _plan(table) for table in split_graph(read_graph_folder(spark, sf_small)))


@pytest.mark.parametrize("query, key", [
    (q.one_stop_departures, "a_src"), (q.two_stop_routes_to_hub, "a_dst"), (q.routes_to_hub_within_stops, "a_dst"),
])
def test_longest_walks_are_not_shuffled(spark, sf_small, query, key):
    """The join that multiplies the walks is the last one: no airport is looked up after it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(query(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    longest = plan[plan.rindex("\n   +- "):]
    assert longest.split("SortMergeJoin [")[1].startswith(key)


def test_diagnostics_are_filtered_before_they_are_compared(spark, sf_small):
    plan = _plan(q.one_stop_intersection(spark, sf_small))
    assert plan.count("LessThan(lat,0.0)") == 2 and "= SEA)" in plan


def test_distance_model_looks_up_each_end_once(spark, sf_small):
    plan = _plan(route_features(read_graph_folder(spark, sf_small)))
    assert "LeftSemi" not in plan


def test_memory_of_grouped_routes_is_bounded(spark, sf_small, monkeypatch):
    """Tasks grow in number with the edges, and a hub's routes are dealt over all of them."""
    monkeypatch.setattr("aerograph.plans.dealing.ROWS_PER_TASK", 100)
    graph = read_graph_folder(spark, sf_small)
    plan = _plan(route_arcs_by_ends(graph).select("src", "dst").distinct())
    # The first shuffle in the text is the last one to run; no other groups the pairs again.
    assert f"hashpartitioning(src, dst, {graph.edges.count() // 100})" in re.sub(r"#\d+L?", "", plan)
    assert re.sub(r"#\d+L?", "", plan).split("hashpartitioning(")[1].startswith("src, dst")


def test_degrees_are_counted_in_tasks_of_bounded_size(spark, sf_small, monkeypatch):
    monkeypatch.setattr("aerograph.plans.dealing.ROWS_PER_TASK", 100)
    graph = read_graph_folder(spark, sf_small)
    plan = re.sub(r"#\d+L?", "", _plan(airport_degrees(graph)))
    assert f"hashpartitioning(src, dst, {graph.edges.count() // 100})" in plan
    # Airports without routes come with the same aggregation, not by a join of the counts.
    assert "LeftOuter" not in plan
