"""Histories and month reports of extract releases, against whole-document parsing and plain searches."""

from __future__ import annotations

import datetime
import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerograph import queries as q
from aerograph.release_history import STATE
from aerograph.sources.graphml import file_status, late_releases, parsed_rows
from aerograph.releases import complete_releases
from tests.conftest import data_root
from tests.test_releases import _int, _reaching


@pytest.fixture(scope="module", params=["odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def releases(folder):
    """Region -> (major, minor) -> landing month, texts of each airport, codes of each airport, routes, all route targets."""
    rows = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("graphml_elements", "graphml_releases")])
    found = defaultdict(dict)
    for file, group in rows.drop_duplicates(["file", "seq"]).sort_values(["file", "seq"]).groupby("file"):
        try:
            root = ET.fromstring("\n".join(group["text"]))
        except ET.ParseError:
            continue
        texts, codes, routes = {}, defaultdict(set), []
        for el in root.iter():
            kind = el.tag.split("}")[-1]
            data = {d.get("key"): "".join(d.itertext()) for d in el} if kind in ("node", "edge") else {}
            if kind == "node" and data.get("labelV") == "airport" and _int(el.get("id")) is not None:
                texts[_int(el.get("id"))] = (data.get("desc"), data.get("city"), _int(data.get("elev")))
                codes[_int(el.get("id"))].add(data.get("code"))
            elif kind == "edge" and data.get("labelE") == "route" and None not in map(_int, map(el.get, ("id", "source", "target"))):
                routes.append((_int(el.get("source")), _int(el.get("target"))))
        region, major, minor = re.search(r"(region-\d+)/routes-(\d+)\.(\d+)\.graphml", file).groups()
        landed = group["landed_at"].iloc[0]
        found[region][int(major), int(minor)] = (datetime.date(landed.year, landed.month, 1), landed, texts, codes, routes)
    return found


def _key(release):
    return tuple(map(int, release.split(".")))


def test_history_gives_back_every_release(spark, folder, releases):
    rows = q.airport_release_history(spark, folder).collect()
    by_airport = defaultdict(list)
    for r in rows:
        by_airport[r.extract_region, r.id].append(r)
    held = defaultdict(dict)
    for (region, airport), runs in by_airport.items():
        runs.sort(key=lambda r: _key(r.from_release))
        order = sorted(releases[region])
        for r in runs:
            first, last = order.index(_key(r.from_release)), order.index(_key(r.to_release))
            assert first <= last and r.current == (last == len(order) - 1)
            for release in order[first:last + 1]:
                assert airport not in held[region, release]
                held[region, release][airport] = (r.desc, r.city, r.elev)
        for a, b in zip(runs, runs[1:]):
            follows = order.index(_key(b.from_release)) == order.index(_key(a.to_release)) + 1
            assert not follows or [str(a[c]) for c in STATE] != [str(b[c]) for c in STATE]
    expected = {(region, release): x[2] for region, found in releases.items() for release, x in found.items() if x[2]}
    assert dict(held) == expected


def test_month_report(spark, folder, releases):
    last = max(x[0] for found in releases.values() for x in found.values())
    expected = set()
    for region, found in releases.items():
        month = min(x[0] for x in found.values())
        while month <= last:
            newest = max(release for release, x in found.items() if x[0] <= month)
            _, _, _, codes, routes = found[newest]
            inside = [r for r in routes if r[0] in codes and r[1] in codes]
            expected.add((region, month, newest, len(codes), len(inside), len(_reaching(codes, routes))))
            month = (month + datetime.timedelta(days=31)).replace(day=1)
    rows = q.monthly_network_report(spark, folder).collect()
    assert {(r[0], r[1], _key(r[2]), *r[3:]) for r in rows} == expected and len(rows) == len(expected)


def test_span_counts_are_close(spark, folder, releases):
    rows = q.destination_span_counts(spark, folder).collect()
    months = sorted({r.from_month for r in rows})
    assert len(rows) == len(months) * (len(months) + 1) // 2
    for r in rows:
        files = [(region, x[4]) for region, found in releases.items() for x in found.values() if r.from_month <= x[0] <= r.to_month]
        exact = len({(region, b) for region, routes in files for _, b in routes})
        assert r.releases == len(files) and abs(r.destinations - exact) <= 0.05 * exact


def test_files_without_a_release_are_left_out(spark):
    rows = spark.createDataFrame([(name, 0, "<graphml/>") for name in (
        "region-1/routes-1.10.graphml", "region-1/latest.graphml", "region-1/routes-99999999999.1.graphml", "routes-1.2.graphml", "x")],
        "file string, seq int, text string").withColumn("landed_at", F.current_timestamp())
    assert [r.file for r in complete_releases(file_status(parsed_rows(rows))).collect()] == ["region-1/routes-1.10.graphml"]
    assert late_releases(rows).isEmpty()
