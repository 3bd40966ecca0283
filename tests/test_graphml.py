"""GraphML extract queries against whole-document parsing with the standard library."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pandas as pd
import pytest

from aerograph import queries as q
from aerograph.sources import graphml
from tests.compare import assert_same_bag, normalise, spark_rows
from tests.conftest import data_root

INT = re.compile(r"^[+-]?[0-9]+$")
FLOAT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(nan|NaN|Infinity|inf)$")
STRINGS = ["type", "code", "icao", "desc", "region", "country", "city", "author", "date", "labelV"]
NUMS = {"runways": 32, "longest": 32, "elev": 32, "lat": "f", "lon": "f", "dist": 32}


def as_int(text, bits):
    if text is None:
        return None
    t = text.strip()
    if not INT.match(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_num(text, kind):
    if kind == "f":
        if text is None or not FLOAT.match(text.strip()):
            return None
        return float(text.strip())
    return as_int(text, kind)


def local(tag):
    return tag.split("}")[-1]


def values(el):
    out = {}
    for d in el:
        if local(d.tag) == "data":
            out[d.get("key")] = "".join(d.itertext())
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def extracts(request):
    folder = os.path.join(data_root(), request.param)
    rows = pd.read_parquet(os.path.join(folder, "graphml_elements.parquet"))
    rows = rows.drop_duplicates(["file", "seq"]).sort_values(["file", "seq"])
    docs = {}
    for f, g in rows.groupby("file"):
        try:
            docs[f] = ET.fromstring("\n".join(g["text"]))
        except ET.ParseError:
            docs[f] = None
    return folder, rows, docs


def test_bad_files(spark, extracts):
    folder, rows, docs = extracts
    got = {r["file"] for r in q.graphml_bad_files(spark, folder).collect()}
    assert got == {f for f, d in docs.items() if d is None}


def _elements(docs, kind):
    for f, root in docs.items():
        if root is None:
            continue
        for el in root.iter():
            if local(el.tag) == kind:
                yield f, el


def test_vertices(spark, extracts):
    folder, _, docs = extracts
    expected = []
    for f, el in _elements(docs, "node"):
        i = as_int(el.get("id"), 64)
        if i is None:
            continue
        v = values(el)
        row = [f, i]
        for c in ["type", "code", "icao", "desc", "region", "runways", "longest", "elev", "country",
                  "city", "lat", "lon", "author", "date", "labelV"]:
            row.append(as_num(v.get(c), NUMS[c]) if c in NUMS else v.get(c))
        expected.append(tuple(normalise(x) for x in row))
    assert_same_bag(spark_rows(q.graphml_vertices(spark, folder)), expected)


def test_edges(spark, extracts):
    folder, _, docs = extracts
    expected = []
    for f, el in _elements(docs, "edge"):
        i, s, t = (as_int(el.get(a), 64) for a in ("id", "source", "target"))
        if None in (i, s, t):
            continue
        v = values(el)
        expected.append((f, i, s, t, as_int(v.get("dist"), 32), v.get("labelE")))
    assert_same_bag(spark_rows(q.graphml_edges(spark, folder)), expected)


def test_violations(spark, extracts):
    folder, _, docs = extracts
    expected = set()
    for kind, keys, attrs, nums in (
        ("node", ["labelV", "type"], ["id"], ["runways", "longest", "elev", "lat", "lon"]),
        ("edge", ["labelE"], ["id", "source", "target"], ["dist"]),
    ):
        for f, el in _elements(docs, kind):
            v = values(el)
            eid = el.get("id")
            for k in keys:
                if k not in v:
                    expected.add((f, kind, eid, k, "missing"))
            for a in attrs:
                if el.get(a) is None:
                    expected.add((f, kind, eid, a, "missing"))
                elif as_int(el.get(a), 64) is None:
                    expected.add((f, kind, eid, a, "invalid"))
            for k in nums:
                if k in v and as_num(v[k], NUMS[k]) is None:
                    expected.add((f, kind, eid, k, "invalid"))
    got = spark_rows(q.graphml_violations(spark, folder))
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_scan_counts(spark, extracts):
    folder, rows, _ = extracts
    expected = Counter()
    for f, text in zip(rows["file"], rows["text"]):
        try:
            el = ET.fromstring(text.strip())
        except ET.ParseError:
            continue
        if local(el.tag) in ("node", "edge"):
            for d in el:
                if local(d.tag) == "data":
                    expected[(f, local(el.tag), d.get("key"))] += 1
    got = {(r["file"], r["kind"], r["key"]): r["values"] for r in q.graphml_scan_counts(spark, folder).collect()}
    assert got == dict(expected)


# One made-up document in several layouts.
NODE = "<node id='7'><data key='code'>  x  </data><data key='code'><![CDATA[a<b]]></data><data key='lat'>1</data></node>"
LAYOUTS = {
    "element per line": ["<graphml><graph>", NODE, "</graph></graphml>"],
    "tag per line": ["<?xml version='1.0'?>", "<graphml><graph>", *NODE.replace("</data><", "</data>\n<").split("\n"), "</graph>", "</graphml>"],
    "one line": ["<?xml version='1.0'?><!DOCTYPE graphml><graphml><graph>" + NODE + "</graph></graphml>"],
    "split attributes": ["<!DOCTYPE graphml>", "<graphml><graph>", "<!-- <node id='8'>", "</node> -->",
                         *NODE.replace(" id=", "\n id=\n").split("\n"), "</graph></graphml>"],
}


def test_layouts(spark, tmp_path):
    rows = [(name, i, None, text) for name, lines in LAYOUTS.items() for i, text in enumerate(lines)]
    rows += rows[:3]  # delivered twice
    for name, lines in LAYOUTS.items():
        (tmp_path / name.replace(" ", "-")).mkdir()
        (tmp_path / name.replace(" ", "-") / "a.graphml").write_text("\n".join(lines))
    landed = spark.createDataFrame(rows, graphml.ELEMENTS_SCHEMA)
    for elements in (landed, graphml.read_graphml_files(spark, str(tmp_path))):
        parsed = graphml.parsed_rows(elements)
        status = graphml.file_status(parsed)
        assert {(r["nodes"], r["edges"], r["complete"]) for r in status.collect()} == {(1, 0, True)}
        got = graphml.graphml_vertices(parsed, status).select("id", "code", "lat").collect()
        assert [tuple(r) for r in got] == [(7, "a<b", 1.0)] * len(LAYOUTS)
    assert {r["file"]: r["rows"] for r in graphml.file_status(graphml.parsed_rows(landed)).collect()} == {
        name: len(lines) for name, lines in LAYOUTS.items()}


def test_encodings(spark, tmp_path):
    """One document in several encodings gives the same rows; unreadable ones are listed.  The document is made up."""
    text = """<?xml version='1.0'
  encoding='{}'?>
<graphml><graph><node id='1'><data key='labelV'>airport</data><data key='type'>airport</data>
<data key='desc'>Málaga\r\nCosta \u00a0 ÿ {}</data></node></graph></graphml>"""
    files = {"utf-8": "UTF-8", "utf-8-sig": "utf-8", "utf-16": "UTF-16", "utf-16-be": "UTF-16", "latin-1": "ISO-8859-1", "cp1252": "windows-1252"}
    for codec, name in files.items():
        wide = "&#x10a; &#xa0a;" if codec in ("latin-1", "cp1252") else "\u010a \u0a0a"
        (tmp_path / f"{codec}.graphml").write_bytes(text.format(name, wide).encode(codec))
    rows, unreadable = graphml.load_graphml(spark, str(tmp_path))
    assert {r.file: (r.id, r.desc) for r in rows.collect()} == {
        f"{codec}.graphml": (1, "Málaga\nCosta \u00a0 ÿ \u010a \u0a0a") for codec in files} and unreadable.isEmpty()
    (tmp_path / "wrong.graphml").write_bytes(text.format("UTF-8", "").encode("latin-1"))
    (tmp_path / "unknown.graphml").write_bytes(text.format("no-such-code", "").encode())
    (tmp_path / "cut.graphml").write_bytes(text.format("UTF-16", "").encode("utf-16")[:-3])
    rows, unreadable = graphml.load_graphml(spark, str(tmp_path), strict=False)
    assert rows.count() == len(files) and {r.file for r in unreadable.collect()} == {"wrong.graphml", "unknown.graphml", "cut.graphml"}
    with pytest.raises(ValueError, match="malformed"):
        graphml.load_graphml(spark, str(tmp_path))


def test_malformed_files_keep_whole_elements_apart(spark):
    # Made-up damage: an undefined entity in one element, and a cut-off end.
    lines = ["<graphml><graph>", NODE, "<node id='1'><data key='a'>&nbsp;</data></node>", NODE, NODE, "<node id='2'><da"]
    rows = [("f", i, None, text) for i, text in enumerate(lines)]
    row = graphml.file_status(graphml.parsed_rows(spark.createDataFrame(rows, graphml.ELEMENTS_SCHEMA))).first()
    assert (row["complete"], row["nodes"], row["rows"]) == (False, 3, 6)


def test_releases_in_any_layout(spark):
    """Every document of the line-wise release table has the elements that a whole-document parse finds."""
    path = os.path.join(data_root(), "sf0.01", "graphml_releases.parquet")
    rows = pd.read_parquet(path).drop_duplicates(["file", "seq"]).sort_values(["file", "seq"])
    expected = {}
    for f, g in rows.groupby("file"):
        try:
            kinds = Counter(local(el.tag) for el in ET.fromstring("\n".join(g["text"])).iter())
            expected[f] = (True, kinds["node"], kinds["edge"])
        except ET.ParseError:
            expected[f] = False
    status = graphml.file_status(graphml.parsed_rows(graphml.read_elements(spark, path)))
    got = {r["file"]: r["complete"] and (True, r["nodes"], r["edges"]) for r in status.collect()}
    assert got == expected


def test_late_releases(spark, extracts):
    from aerograph.sources.graphml import load_graphml, LATE_RELEASES_SQL
    from tests.compare import duck_rows

    folder, _, _ = extracts
    got = sorted((r["file"], r["release"], r["newest_before"]) for r in q.late_releases(spark, folder).collect())
    expected = sorted((r[0], r[1], r[3]) for r in duck_rows(folder, LATE_RELEASES_SQL))
    assert got == expected


def test_release_catalog_counts(spark, extracts):
    folder, rows, docs = extracts
    cat = {r["file"]: r for r in q.graphml_release_catalog(spark, folder).collect()}
    assert set(cat) == set(docs)
    for f, root in docs.items():
        assert cat[f]["complete"] == (root is not None)
        if root is not None:
            kinds = Counter(local(el.tag) for el in root.iter())
            assert (cat[f]["nodes"], cat[f]["edges"]) == (kinds["node"], kinds["edge"])
