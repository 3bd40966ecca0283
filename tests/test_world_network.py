"""Hub placement and the merged network against plain Python on small and made-up tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd

from aerograph import queries as q
from aerograph.graph import PropertyGraph, read_graph_folder
from aerograph.operators.placement import hub_placement
from aerograph.operators.routes import routes_to_hub
from aerograph.world_network import merged_airports, write_world_network


def _choose(nodes, arcs, hubs):
    covers = {n: {n} for n in nodes}
    for a, b in arcs:
        if a in nodes and b in nodes:
            covers[b].add(a)
    done, rows = set(), []
    while len(rows) < hubs and done != nodes:
        best = min(nodes, key=lambda n: (-len(covers[n] - done), n))
        added = len(covers[best] - done)
        done |= covers[best]
        rows.append((len(rows) + 1, best, added, len(done)))
    return rows


def test_hubs_are_those_of_a_plain_greedy_choice(spark, sf_small):
    v, e = (pd.read_parquet(f"{sf_small}/{t}.parquet") for t in ("vertices", "edges"))
    e = e[e["labelE"] == "route"]
    want = _choose(set(v[v["labelV"] == "airport"]["id"].tolist()), list(zip(e["src"], e["dst"], strict=True)), 20)
    assert [tuple(r) for r in q.hub_placement(spark, sf_small).orderBy("rank").collect()] == want


def test_placement_ends_when_all_are_covered(spark):
    vertices = spark.createDataFrame([(i, "airport") for i in (1, 2, 3, 4, 4)], "id long, labelV string")
    edges = spark.createDataFrame([(1, 2, 1, "route", 1), (2, 2, 1, "route", 1), (3, 3, 3, "route", 1), (4, 3, 4, "route", 1)],
                                  "id long, src long, dst long, labelE string, dist int")
    rows = [tuple(r) for r in hub_placement(PropertyGraph(vertices, edges)).orderBy("rank").collect()]
    assert rows == [(1, 1, 2, 2), (2, 4, 2, 4)]
    assert hub_placement(PropertyGraph(vertices.limit(0), edges)).collect() == []


def _miles(a, b):
    (p, x), (r, y) = [(math.radians(lat), math.radians(lon)) for lat, lon in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((y - x) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def _merge(rows):
    """Union of all pairs; rows of (region, local id, icao, lat, lon)."""
    group = {r[:2]: {r[:2]} for r in rows}
    by_code = defaultdict(set)
    for r in rows:
        if r[2] and r[2].strip() and not any(x is None or math.isnan(x) for x in r[3:]):
            by_code[r[2].strip().lower()].add(r)
    for same in by_code.values():
        for a in same:
            for b in same:
                if group[a[:2]] is not group[b[:2]] and _miles(a[3:], b[3:]) <= 5:
                    group[a[:2]] |= group[b[:2]]
                    for member in group[b[:2]]:
                        group[member] = group[a[:2]]
    return {(*k, *min(g), len(g)) for k, g in group.items()}


AIRPORTS = "id long, extract_region string, local_id long, icao string, lat double, lon double, code string, city string, country string, labelV string"


def _regional(spark, airports, routes=()):
    rows = [(i, *a, f"C{i}" if i else "SEA", None, None, "airport") for i, a in enumerate(airports)]
    edges = [(i, a, b, "route", 1) for i, (a, b) in enumerate(routes)]
    return PropertyGraph(spark.createDataFrame(rows, AIRPORTS),
                         spark.createDataFrame(edges, "id long, src long, dst long, labelE string, dist int"))


def test_merged_airports_of_odd_rows(spark):
    nan = float("nan")
    rows = [("b", 1, "KSEA", 47.45, -122.3), ("a", 9, " ksea ", 47.46, -122.31), ("a", 10, "KSEA", 47.52, -122.31), ("a", 11, "KSEA", 40.0, -122.3),
            ("a", 1, "NFFN", -17.0, 179.99), ("b", 2, "NFFN", -17.0, -179.99), ("a", 2, "", 1.0, 1.0), ("b", 3, " ", 1.0, 1.0), ("c", 1, None, 1.0, 1.0),
            ("c", 2, "XXXX", nan, 1.0), ("c", 3, "XXXX", nan, 1.0), ("c", 4, "XXXX", None, 1.0), ("c", 5, "POLE", 90.0, 10.0), ("d", 5, "POLE", 90.0, -170.0)]
    got = merged_airports(_regional(spark, rows)).select("extract_region", "local_id", "merged_region", "merged_id", "members").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _merge(rows)
    assert ("b", 1, "a", 9, 3) in _merge(rows)


def test_itineraries_cross_regions(spark, tmp_path):
    # 0 is the hub; 1 and 2 are one airport, listed by two regions.
    rows = [("a", 1, "KSEA", 47.4, -122.3), ("a", 2, "SCEL", -33.4, -70.8), ("b", 1, "SCEL", -33.4, -70.8), ("b", 2, "SCCI", -53.0, -70.9)]
    write_world_network(_regional(spark, rows, [(1, 0), (3, 2)]), str(tmp_path))
    got = [r.route for r in routes_to_hub(read_graph_folder(spark, str(tmp_path))).collect()]
    assert sorted(got) == [["C1", "SEA"], ["C3", "C1", "SEA"]]


def test_merged_airports_of_the_newest_releases(spark, sf_small):
    from aerograph import releases

    graph = releases.latest_release_graph(*q._all_extracts(spark, sf_small))
    rows = [tuple(r) for r in graph.airports().select("extract_region", "local_id", "icao", "lat", "lon").collect()]
    got = [tuple(r) for r in q.world_network(spark, sf_small).collect()]
    assert len(got) == len(set(got)) and set(got) == _merge(rows)
