"""Network algorithms against brute-force Python versions on whole small tables."""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from aerograph import queries as q
from aerograph.graph import PropertyGraph, read_graph_folder
from aerograph.operators import closures, communities, distance_model, network
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _network(folder):
    v = pd.read_parquet(os.path.join(folder, "vertices.parquet"))
    e = pd.read_parquet(os.path.join(folder, "edges.parquet"))
    air = v[v["labelV"] == "airport"]
    nodes = set(air["id"].tolist())
    arcs = e[(e["labelE"] == "route") & e["src"].isin(nodes) & e["dst"].isin(nodes)]
    hubs = set(air[air["code"] == "SEA"]["id"].tolist())
    return nodes, arcs, hubs


def test_min_stops(spark, folder):
    nodes, arcs, hubs = _network(folder)
    rev = defaultdict(set)
    for s, d in zip(arcs["src"], arcs["dst"]):
        rev[d].add(s)
    dist = {h: 0 for h in hubs}
    dq = deque(hubs)
    while dq:
        x = dq.popleft()
        for s in rev[x]:
            if s not in dist:
                dist[s] = dist[x] + 1
                dq.append(s)
    expected = {n: d - 1 for n, d in dist.items() if n not in hubs}
    got = {r["id"]: r["stops"] for r in q.min_stops_to_hub(spark, folder).collect()}
    assert got == expected


def test_shortest_distance(spark, folder):
    nodes, arcs, hubs = _network(folder)
    ok = arcs[arcs["dist"].notna() & (arcs["dist"] >= 0)]
    rev = defaultdict(list)
    for s, d, w in zip(ok["src"], ok["dst"], ok["dist"]):
        rev[d].append((s, int(w)))
    best = {h: 0 for h in hubs}
    heap = [(0, h) for h in hubs]
    while heap:
        c, x = heapq.heappop(heap)
        if c > best.get(x, float("inf")):
            continue
        for s, w in rev[x]:
            if c + w < best.get(s, float("inf")):
                best[s] = c + w
                heapq.heappush(heap, (c + w, s))
    expected = {n: m for n, m in best.items() if n not in hubs}
    got = {r["id"]: r["miles"] for r in q.shortest_distance_to_hub(spark, folder).collect()}
    assert got == expected


def test_hub_closure_impact(spark, folder):
    """Close each airport in turn and count who has lost the way to a hub."""
    _, arcs, hubs = _network(folder)
    back = defaultdict(set)
    for s, d in zip(arcs["src"], arcs["dst"]):
        back[d].add(s)

    def connected(closed):
        seen = hubs - {closed}
        todo = list(seen)
        while todo:
            new = back[todo.pop()] - seen - {closed}
            seen |= new
            todo += new
        return seen

    everyone = connected(None)
    lost = {n: len(everyone) - 1 - len(connected(n)) for n in everyone}
    rows = q.hub_closure_impact(spark, folder).collect()
    assert {r["id"]: r["cut_off"] for r in rows} == {n: k for n, k in lost.items() if k} and len(rows) > 10


def test_hub_closure_in_a_chain_with_a_detour(spark):
    """3 to 6 reach the hub through 2; 5 has two ways, which meet again in 2.  The network is made up."""
    airports = spark.createDataFrame([(i, "SEA" if i == 1 else "X", "airport") for i in range(1, 8)], "id long, code string, labelV string")
    ends = [(2, 1), (3, 2), (4, 2), (5, 3), (5, 4), (6, 5), (1, 7), (4, 4), (2, 7), (7, 7), (3, 5)]
    edges = spark.createDataFrame([(0, a, b, None, "route") for a, b in ends], "id long, src long, dst long, dist int, labelE string")
    rows = closures.hub_closure_impact(PropertyGraph(airports, edges)).collect()
    assert {tuple(r) for r in rows} == {(1, 5), (2, 4), (5, 1)}


def test_connected_components(spark, folder):
    nodes, arcs, _ = _network(folder)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in zip(arcs["src"], arcs["dst"]):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r["id"]: r["component"] for r in q.connected_components(spark, folder).collect()}
    assert got == expected


def test_strongly_connected_components(spark, folder):
    nodes, arcs, _ = _network(folder)
    adj = defaultdict(set)
    for s, d in zip(arcs["src"], arcs["dst"]):
        adj[s].add(d)
    index, low, on, stack, comp, counter = {}, {}, set(), [], {}, [0]
    for root in sorted(nodes):
        if root in index:
            continue
        work = [(root, iter(sorted(adj[root])))]
        index[root] = low[root] = counter[0]; counter[0] += 1
        stack.append(root); on.add(root)
        while work:
            v, it = work[-1]
            nxt = next(it, None)
            if nxt is not None:
                if nxt not in index:
                    index[nxt] = low[nxt] = counter[0]; counter[0] += 1
                    stack.append(nxt); on.add(nxt)
                    work.append((nxt, iter(sorted(adj[nxt]))))
                elif nxt in on:
                    low[v] = min(low[v], index[nxt])
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop(); on.discard(w); members.append(w)
                    if w == v:
                        break
                for m in members:
                    comp[m] = min(members)
    got = {r["id"]: r["component"] for r in q.strongly_connected_components(spark, folder).collect()}
    assert got == comp


def _modularity(arcs, community):
    """Share of arcs inside communities beyond what the nodes' degrees would bring about."""
    inside, degree = 0, Counter()
    for a, b in arcs:
        inside += community[a] == community[b]
        degree[community[a]] += 1
        degree[community[b]] += 1
    return inside / len(arcs) - sum((d / (2 * len(arcs))) ** 2 for d in degree.values())


def test_communities_are_denser_than_chance(spark, sf_small):
    graph = read_graph_folder(spark, sf_small)
    rows = communities.route_communities(graph).collect()
    community = {r["id"]: r["community"] for r in rows}
    assert len(rows) == len(community) == network.route_nodes(graph).count()
    sizes = Counter(community.values())
    assert all(r["members"] == sizes[r["community"]] for r in rows) and len(sizes) > 1
    arcs = [(r["src"], r["dst"]) for r in network.route_arcs(graph).where("src != dst").collect()]
    assert _modularity(arcs, community) > 0.15  # one community for all has 0


def test_two_groups_joined_by_one_route(spark):
    # Made-up airports: 1 to 5 and 11 to 15 are linked among themselves, 20 has no routes.
    groups = [range(1, 6), range(11, 16)]
    arcs = [(a, b) for g in groups for a in g for b in g if a < b] + [(5, 11)]
    vertices = spark.createDataFrame([(i, "airport") for g in [*groups, [20]] for i in g], "id long, labelV string")
    edges = spark.createDataFrame([(0, a, b, 1, "route") for a, b in arcs], "id long, src long, dst long, dist int, labelE string")
    got = {(r["id"], r["community"], r["members"]) for r in communities.route_communities(PropertyGraph(vertices, edges)).collect()}
    assert got == {(i, min(g), 5) for g in groups for i in g} | {(20, 20, 1)}


def test_distance_model_holdout(spark, folder):
    graph = read_graph_folder(spark, folder)
    assert distance_model.holdout_error(graph) <= 0.05
    pred = q.route_distance_model(spark, folder)
    assert pred.where("predicted < 0").count() == 0


def _nearest(positions, top=3, miles=500):
    """All pairs: positions are ``{id: [(lat, lon), ...]}``."""
    points = np.radians([(lat, lon) for p in positions.values() for lat, lon in p])
    owner = np.array([i for i, p in positions.items() for _ in p])
    found = {}
    for i, own in positions.items():
        best = {}
        for lat, lon in np.radians(own):
            half = np.sin((points[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(points[:, 0]) * np.sin((points[:, 1] - lon) / 2) ** 2
            gaps = 2 * 3958.8 * np.arcsin(np.sqrt(np.minimum(half, 1)))
            for other, gap in zip(owner[gaps <= miles].tolist(), gaps[gaps <= miles].tolist()):
                best[other] = min(gap, best.get(other, gap))
        best.pop(i, None)
        found |= {(i, k): (other, gap) for k, (gap, other) in enumerate(sorted((round(g, 6), o) for o, g in best.items())[:top], 1)}
    return found


def test_results_do_not_depend_on_how_routes_are_dealt(spark, sf_small, monkeypatch):
    searches = [q.airport_degrees, q.connected_components, q.hub_placement, q.new_route_candidates, q.shortest_distance_to_hub]
    few = [sorted(search(spark, sf_small).collect()) for search in searches]
    monkeypatch.setattr("aerograph.plans.dealing.ROWS_PER_TASK", 500)
    assert [sorted(search(spark, sf_small).collect()) for search in searches] == few
