"""Writers and jobs: GraphML round trip, table publishing, streaming counts, reports."""

from __future__ import annotations

import datetime
import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerograph import job, queries as q, reports
from aerograph.graph import read_graph_folder
from aerograph.graph_tables import write_graph_tables
from aerograph.operators.hierarchy import ELEVATIONS_BY_COUNTRY_SQL
from aerograph.sources import graphml
from aerograph.streaming.graphml_counts import run_stream_counts
from tests.compare import duck_rows, normalise, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _table_rows(spark, path, cols):
    return spark_rows(spark.read.parquet(path).select(*cols))


def test_graph_table_write(spark, odd):
    graph = read_graph_folder(spark, odd)
    out = tempfile.mkdtemp(prefix="tables-")
    got = {(r["table"], r["label"]): (r["kept"], r["quarantined"]) for r in write_graph_tables(graph, out).collect()}
    v = pd.read_parquet(f"{odd}/vertices.parquet")
    e = pd.read_parquet(f"{odd}/edges.parquet")
    expected = Counter()
    vkey = v.astype(str).apply(tuple, axis=1)
    for label, grp in v.assign(k=vkey).groupby("labelV"):
        expected[("vertices", label)] = (grp["k"].nunique(), len(grp) - grp["k"].nunique())
    ids = set(v["id"])
    ok = e["src"].isin(ids) & e["dst"].isin(ids)
    ekey = e.astype(str).apply(tuple, axis=1)
    for label, grp in e.assign(k=ekey, ok=ok).groupby("labelE"):
        good = grp[grp["ok"]]
        expected[("edges", label)] = (good["k"].nunique(), len(grp) - good["k"].nunique())
    assert got == dict(expected)
    # A rerun replaces the output instead of appending to it.
    write_graph_tables(graph, out)
    assert spark.read.parquet(f"{out}/vertices").count() == sum(k for (t, _), (k, _) in got.items() if t == "vertices")


def test_stream_counts(spark, odd):
    got = {(r["file"], r["kind"], r["label"]): r["elements"] for r in q.graphml_stream_counts(spark, odd).collect()}
    rows = pd.read_parquet(f"{odd}/graphml_elements.parquet").drop_duplicates(["file", "seq"])
    expected = Counter()
    for f, text in zip(rows["file"], rows["text"]):
        try:
            el = ET.fromstring(text.strip())
        except ET.ParseError:
            continue
        kind = el.tag.split("}")[-1]
        if kind in ("node", "edge"):
            key = "labelV" if kind == "node" else "labelE"
            label = None
            for d in el:
                if d.tag.split("}")[-1] == "data" and d.get("key") == key:
                    label = "".join(d.itertext())
            expected[(f, kind, label)] += 1
    assert got == dict(expected)


def test_stream_counts_resume(spark, tmp_path):
    """Rows that arrive again after a restart count once, and earlier counts stay."""
    node = "<node id='1'><data key='labelV'>airport</data></node>"
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    when = datetime.datetime(2025, 1, 1)
    for seqs in ([0, 1], [1, 2, 2]):
        rows = [("f", i, when, node) for i in seqs]
        spark.createDataFrame(rows, graphml.ELEMENTS_SCHEMA).write.mode("append").parquet(landed)
        counts = run_stream_counts(spark, landed, f"{out}/counts", f"{out}/checkpoint").collect()
        assert [tuple(r) for r in counts] == [("f", "node", "airport", max(seqs) + 1)]


def test_stream_counts_take_waiting_files_together(spark, tmp_path):
    """Many small files that wait are one micro-batch, since each batch opens and saves the whole state."""
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    row = (F.lit("f").alias("file"), F.col("id").cast("int").alias("seq"), F.lit(datetime.datetime(2025, 1, 1)).alias("landed_at"),
           F.lit("<node id='1'><data key='labelV'>airport</data></node>").alias("text"))
    spark.range(12, numPartitions=6).select(*row).write.parquet(landed)
    counts = run_stream_counts(spark, landed, f"{out}/counts", f"{out}/checkpoint").collect()
    assert [tuple(r) for r in counts] == [("f", "node", "airport", 12)]
    assert [name for name in os.listdir(f"{out}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_elevation_report_lines(spark, odd):
    lines = {r["line_no"]: r["line"] for r in q.elevation_report(spark, odd).collect()}
    groups = duck_rows(odd, ELEVATIONS_BY_COUNTRY_SQL)
    assert lines[0] == "CONTINENT\t COUNTRY\t ELEVATIONS"
    assert sorted(lines) == list(range(len(groups) + 1))

    def fmt(x):
        return "null" if x is None else str(x)

    body = Counter(
        f"{fmt(g[0])} ({fmt(g[1])})\t {fmt(g[2])} ({fmt(g[2])})\t [{','.join(str(x) for x in g[4])}]"
        for g in groups
    )
    assert Counter(lines[i] for i in lines if i) == body


def test_route_report_file_bytes(spark, sf_small):
    graph = read_graph_folder(spark, sf_small)
    from aerograph.operators.routes import routes_to_hub

    lines = reports.route_report_lines(routes_to_hub(graph))
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "b1.txt")
    reports.write_report(lines, out, encoding="UTF-16BE")
    text = open(out, "rb").read().decode("utf-16-be")
    assert text.startswith("CODE\t ORIGIN\t ROUTE\n") and text.endswith("\n")
    assert Counter(text.split("\n")[1:-1]) == Counter(
        r["line"] for r in lines.where("line_no = 1").collect())
    # Header only when there is nothing to report.
    empty = reports.route_report_lines(routes_to_hub(graph).limit(0))
    reports.write_report(empty, out)
    assert open(out, "rb").read() == b"CODE\t ORIGIN\t ROUTE\n"


# A made-up extract: one good file, one with a violation, one cut off.
GOOD = [
    "<?xml version='1.0' encoding='UTF-8'?>",
    "<graphml xmlns='http://graphml.graphdrawing.org/xmlns'>",
    "  <graph id='g' edgedefault='directed'>",
    "  <node id='1'><data key='labelV'>airport</data><data key='type'>airport</data><data key='code'>SEA</data></node>",
    "  <node id='2'><data key='labelV'>airport</data><data key='type'>airport</data><data key='code'>AAA</data>"
    "<data key='city'>Älby</data><data key='lat'>-1.5</data><data key='lon'>-2</data><data key='elev'>12</data></node>",
    "  <node id='3'><data key='labelV'>country</data><data key='type'>country</data><data key='code'>CC</data>"
    "<data key='desc'>Cland</data></node>",
    "  <node id='4'><data key='labelV'>continent</data><data key='type'>continent</data><data key='code'>NA</data>"
    "<data key='desc'>North</data></node>",
    "  <edge id='9' source='2' target='1'><data key='labelE'>route</data></edge>",
    "  <edge id='9' source='3' target='2'><data key='labelE'>contains</data></edge>",
    "  <edge id='9' source='4' target='2'><data key='labelE'>contains</data></edge>",
    "  </graph>",
    "</graphml>",
]


def test_report_job(spark):
    rows = []
    for name, lines in (("good", GOOD), ("violating", GOOD[:4] + ["  <node id='x'><data key='type'>a</data></node>"] + GOOD[10:]),
                        ("cut", GOOD[:5] + ["  <edge id='1' source='2'"])):
        rows += [(f"extracts/region-0000001/{name}-1.00.graphml", i, datetime.datetime(2025, 1, 1), t)
                 for i, t in enumerate(lines)]
    folder = tempfile.mkdtemp(prefix="landed-")
    path = os.path.join(folder, "graphml_elements.parquet")
    spark.createDataFrame(rows, "file string, seq int, landed_at timestamp, text string").write.parquet(path)
    out = tempfile.mkdtemp(prefix="job-")
    got = sorted(tuple(r) for r in job.run(spark, path, out, stamp="01-02-2025-030405").collect())
    f = "extracts/region-0000001/good-1.00.graphml"
    assert got == sorted([
        (f, "b1", "CODE\t ORIGIN\t ROUTE"), (f, "b1", "AAA\t Älby\t [AAA,SEA]"),
        (f, "b2", "CONTINENT\t COUNTRY\t ELEVATIONS"), (f, "b2", "NA (North)\t CC (CC)\t [12]"),
    ])
    b1 = open(f"{out}/extracts/region-0000001/good-1.00/01-02-2025-030405-b1.txt", "rb").read()
    assert b1 == "CODE\t ORIGIN\t ROUTE\nAAA\t Älby\t [AAA,SEA]\n".encode("utf-16-be")
    def reasons(name):
        return open(f"{out}/extracts/region-0000001/{name}-1.00/01-02-2025-030405-rejected.txt", "rb").read().decode("utf-16-be")

    assert reasons("cut") == "not a well-formed document\n"
    assert reasons("violating") == "node x id invalid\nnode x labelV missing\n"


def test_report_job_on_files(spark, tmp_path):
    good, bad = tmp_path / "in" / "good.graphml", tmp_path / "in" / "deep" / "bad.graphml"
    bad.parent.mkdir(parents=True)
    good.write_text("\n".join(GOOD))
    bad.write_text("\n".join(GOOD[:5]))
    out = str(tmp_path / "out")
    with pytest.raises(ValueError, match="not a well-formed document"):
        job.run(spark, str(bad), out)
    assert not os.path.exists(out)
    # A run that stopped early left only its note; the next one takes over its stamp.
    os.makedirs(out)
    open(f"{out}/_started-01-02-2025-030405", "w").close()
    job.run(spark, str(tmp_path / "in"), out)
    assert sorted(os.listdir(f"{out}/good")) == [".01-02-2025-030405-b1.txt.crc", ".01-02-2025-030405-b2.txt.crc",
                                                 "01-02-2025-030405-b1.txt", "01-02-2025-030405-b2.txt"]
    assert os.path.exists(f"{out}/deep/bad/01-02-2025-030405-rejected.txt")
    assert job.run_stamp(spark, out) != "01-02-2025-030405"


def test_reports_are_written_by_many_tasks(spark, tmp_path):
    """However short the reports are: the files take the time, not their lines."""
    rows = [(f"region-{i}.graphml", "b1", 0, None, None, "HEADER") for i in range(40)]
    lines = spark.createDataFrame(rows, "file string, report string, section int, k1 string, k2 string, line string").coalesce(1)
    context = spark.sparkContext
    context.setJobGroup("report-files", "reports of many files")
    try:
        job.write_reports(lines, str(tmp_path), "now")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("report-files") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all((tmp_path / f"region-{i}" / "now-b1.txt").read_bytes().decode("utf-16-be") == "HEADER\n" for i in range(40))
