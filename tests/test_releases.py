"""Queries over extract releases, against whole-document parsing and plain Python searches."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pandas as pd
import pytest

from aerograph import queries as q, releases
from aerograph.operators.routes import routes_to_hub
from tests.conftest import data_root


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None


@pytest.fixture(scope="module")
def documents():
    """Region -> release -> (airport codes by id, route ends) of every well-formed file."""
    folder = os.path.join(data_root(), "sf0.01")
    rows = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("graphml_elements", "graphml_releases")])
    found = defaultdict(dict)
    for file, group in rows.drop_duplicates(["file", "seq"]).sort_values(["file", "seq"]).groupby("file"):
        try:
            root = ET.fromstring("\n".join(group["text"]))
        except ET.ParseError:
            continue
        airports, routes = defaultdict(set), []
        for el in root.iter():
            kind = el.tag.split("}")[-1]
            data = {d.get("key"): "".join(d.itertext()) for d in el} if kind in ("node", "edge") else {}
            if kind == "node" and data.get("labelV") == "airport" and _int(el.get("id")) is not None:
                airports[_int(el.get("id"))].add(data.get("code"))
            elif kind == "edge" and data.get("labelE") == "route" and None not in map(_int, map(el.get, ("id", "source", "target"))):
                routes.append((_int(el.get("source")), _int(el.get("target"))))
        region, major, minor = re.search(r"(region-\d+)/routes-(\d+)\.(\d+)\.graphml", file).groups()
        found[region][int(major), int(minor)] = (f"{major}.{minor}", airports, routes)
    return found


def _reaching(airports, routes):
    back = defaultdict(set)
    for a, b in routes:
        if a in airports and b in airports:
            back[b].add(a)
    seen = {i for i, codes in airports.items() if "SEA" in codes}
    todo = list(seen)
    while todo:
        new = back[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def test_hub_reachability_changes(spark, documents):
    expected = set()
    for region, by_release in documents.items():
        if len(by_release) > 1:
            (old, a, ra), (new, b, rb) = (by_release[k] for k in sorted(by_release)[-2:])
            was, now = _reaching(a, ra), _reaching(b, rb)
            expected |= {(region, old, new, i, "gained" if i in now else "lost", i in a and i in b) for i in was ^ now}
    got = [tuple(r) for r in q.hub_reachability_delta(spark, os.path.join(data_root(), "sf0.01")).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_latest_release_graph(spark, documents):
    """The joint graph has each region's newest release, and the itineraries of those releases' own reports."""
    folder = os.path.join(data_root(), "sf0.01")
    parsed, status = q._all_extracts(spark, folder)
    graph = releases.latest_release_graph(parsed, status)
    newest = {region: by_release[max(by_release)][0] for region, by_release in documents.items()}
    assert {tuple(r) for r in graph.vertices.select("extract_region", "release").distinct().collect()} == set(newest.items())
    keys = releases.graph_rows(graph).where("kind = 'vertex'").select("extract_region", "local_id", "id").distinct()
    assert keys.count() == keys.select("id").distinct().count() == keys.select("extract_region", "local_id").distinct().count()
    report = q.route_report_by_release(spark, folder).collect()
    lines = Counter()
    for r in report:
        if newest[r["extract_region"]] == r["release"]:
            lines[r["line"].rsplit("\t", 1)[1].strip()] += r["itineraries"]
    joint = Counter(f"[{','.join(map(str, r['route']))}]" for r in routes_to_hub(graph).collect())
    assert joint == +lines and joint
    assert all((r["previous"] is None) == (r["previous_release"] is None) for r in report)
    assert all(r["itineraries"] or r["previous"] for r in report)
