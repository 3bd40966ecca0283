"""The batch report job: GraphML documents in, two text reports per document out.

Every well-formed document without violations is one graph, with ids local to
the file.  The graphs of all files are processed together: vertex keys become
``(file, id)`` structs, so every pattern join stays inside its file while all
files share the same joins, shuffles and tasks.  For each file the job writes
``<stamp>-b1.txt`` (routes) and ``<stamp>-b2.txt`` (elevations) into that
file's output folder, in UTF-16BE without byte-order mark, header first.  A
rejected file gets ``<stamp>-rejected.txt`` with its reasons instead.

Run as ``spark-submit aerograph/job.py <input> <output folder>``.  The input is
a GraphML file, a folder of them, or a Parquet table of landed rows.  A single
file that is malformed or has violations fails the run.  A run that stopped is
repeated under its own stamp, so that it replaces the reports it left.
"""

from __future__ import annotations

import sys
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions import format_array, format_label, null_text
from aerograph.graph import PropertyGraph
from aerograph.operators.aggregates import collect_sorted
from aerograph.operators.hierarchy import elevation_matches
from aerograph.operators.routes import south_west_origin, walks_to_hubs
from aerograph.plans import materialise
from aerograph.reports import ELEVATION_HEADER, ROUTE_HEADER, SEP
from aerograph.schema import DEFAULT_HUB
from aerograph.sources import graphml
from aerograph.sources.files import file_system, is_file

STAMP_FORMAT = "%d-%m-%Y-%H%M%S"
MOVES_AT_A_TIME = 32


@dataclass
class LoadedFiles:
    """Documents read and checked: elements, one status row each, and violations."""

    parsed: DataFrame
    status: DataFrame
    violations: DataFrame

    def accepted(self) -> DataFrame:
        """Status rows of the well-formed files without violations."""
        return self.status.where("complete").join(self.violations.select("file"), "file", "left_anti")

    def rejected(self) -> DataFrame:
        """``file, reason`` of the files left out: one row per reason."""
        cut = self.status.where("NOT complete").select("file", F.lit("not a well-formed document").alias("reason"))
        return cut.unionByName(self.violations.select("file", F.concat_ws(
            " ", "kind", F.coalesce("element_id", F.lit("without id")), "field", "problem").alias("reason")))


def load_files(elements: DataFrame) -> LoadedFiles:
    """Read and check all documents, each intermediate table worked out once."""
    parsed = graphml.parsed_rows(elements)
    status = graphml.file_status(parsed)
    return LoadedFiles(parsed, status, materialise(graphml.graphml_violations(parsed, status), "violations"))


def file_graphs(parsed: DataFrame, files: DataFrame) -> PropertyGraph:
    """The graphs of ``files``, all well-formed, as one with ``(file, id)`` keys."""
    complete = files.select("file", F.lit(True).alias("complete"))
    vertices = graphml.graphml_vertices(parsed, complete).withColumn("id", F.struct("file", "id"))
    edges = graphml.graphml_edges(parsed, complete).withColumn(
        "src", F.struct("file", F.col("src").alias("id"))).withColumn("dst", F.struct("file", F.col("dst").alias("id")))
    return PropertyGraph(materialise(vertices, "vertices"), materialise(edges, "edges"))


def route_lines(graph: PropertyGraph, hub: str = DEFAULT_HUB) -> DataFrame:
    """``file, line``: the route report's body lines of every file."""
    walks = walks_to_hubs(graph, [hub], max_routes=2, origin=south_west_origin())
    return walks.select(F.col("originId.file").alias("file"), F.concat_ws(
        SEP, null_text("originCode"), null_text("originCity"), format_array("route")).alias("line"))


def route_report_lines(graph: PropertyGraph, files: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Route reports of ``files``, the header included: file, report, section, k1, k2, line."""
    nothing = F.lit(None).cast("string")
    header = files.select("file", F.lit(0).alias("section"), F.lit(ROUTE_HEADER).alias("line"))
    body = route_lines(graph, hub).select("file", F.lit(1).alias("section"), "line")
    return header.unionByName(body).select("file", F.lit("b1").alias("report"), "section", nothing.alias("k1"),
                                           nothing.alias("k2"), "line")


def report_lines(graph: PropertyGraph, files: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Report lines of every file: file, report, section, k1, k2, line.

    ``section`` 0 is the header; body lines sort by ``k1, k2`` within a file
    (route bodies have no order).
    """
    keys = ["file", "continentCode", "continentName", "countryCode", "countryName"]
    groups = collect_sorted(elevation_matches(graph, keep=("file",)), keys, "airportElevation", "airportElevations")
    elevations = groups.select(
        "file", F.lit("b2").alias("report"), F.lit(1).alias("section"),
        F.col("continentCode").alias("k1"), F.col("countryCode").alias("k2"),
        F.concat_ws(SEP, format_label("continentCode", "continentName"),
                    format_label("countryCode", "countryCode"), format_array("airportElevations")).alias("line"),
    )
    nothing = F.lit(None).cast("string")
    header = files.select("file", F.lit("b2").alias("report"), F.lit(0).alias("section"), nothing.alias("k1"),
                          nothing.alias("k2"), F.lit(ELEVATION_HEADER).alias("line"))
    return route_report_lines(graph, files, hub).unionByName(header).unionByName(elevations)


def write_reports(lines: DataFrame, output: str, stamp: str) -> None:
    """Write each file's reports as ``<output>/<file without .graphml>/<stamp>-<report>.txt``.

    All reports are written by one partitioned write (each in one task, lines
    sorted within it), whose tasks put their own part files in place.  Opening
    files costs more than their few lines, so the number of tasks is given:
    Spark would choose it by the size of the lines.  Each part file is then moved to its final name; the moves are
    file-system metadata operations, many at a time.
    """
    spark = lines.sparkSession
    root = output.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    place = F.concat_ws("/", F.regexp_replace(F.col("file"), r"\.graphml$", ""), "report")
    (lines.withColumn("place", place)
     .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "place")
     .sortWithinPartitions("place", "section", "k1", "k2")
     .select("place", "line")
     .write.mode("overwrite").partitionBy("place")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .option("encoding", "UTF-16BE").option("lineSep", "\n").option("sep", "\x01")
     .option("quote", "\x00").option("escape", "\x00")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").csv(staging))
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs, base = file_system(spark, staging)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(base.toUri(), spark._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE

    def move(part) -> None:
        folder, _, report = unquote(part.getParent().getName().removeprefix("place=")).rpartition("/")
        target = hpath(f"{root}/{folder}/{stamp}-{report}.txt")
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(part, target):
            files.rename(part, target, replace)

    with ThreadPoolExecutor(MOVES_AT_A_TIME) as pool:
        for _ in pool.map(move, [found.getPath() for found in fs.globStatus(hpath(base, "place=*/part-*"))]):
            pass
    fs.delete(base, True)


def run_stamp(spark: SparkSession, output: str) -> str:
    """The stamp of the run that stopped before its end in ``output``, or else a new one.

    A run notes its stamp in an empty file ``_started-<stamp>`` and its end in
    ``_finished-<stamp>``.
    """
    fs, root = file_system(spark, output)
    fs.mkdirs(root)
    names = {status.getPath().getName() for status in fs.listStatus(root)}
    stopped = sorted(n[len("_started-"):] for n in names
                     if n.startswith("_started-") and n.replace("started", "finished") not in names)
    stamp = stopped[-1] if stopped else time.strftime(STAMP_FORMAT, time.localtime())
    _note(spark, output, f"_started-{stamp}")
    return stamp


def _note(spark: SparkSession, output: str, name: str) -> None:
    fs, path = file_system(spark, f"{output.rstrip('/')}/{name}")
    fs.create(path, True).close()


def write_all(files: LoadedFiles, output: str, stamp: str | None = None, hub: str = DEFAULT_HUB) -> DataFrame:
    """Write the reports of all accepted files and the reasons of the others.

    Returns the report lines as ``file, report, line``.  ``stamp`` defaults to
    :func:`run_stamp`.
    """
    spark = files.parsed.sparkSession
    stamp = stamp or run_stamp(spark, output)
    accepted = materialise(files.accepted(), "accepted")
    lines = materialise(report_lines(file_graphs(files.parsed, accepted), accepted, hub), "report-lines")
    nothing = F.lit(None).cast("string")
    reasons = files.rejected().select("file", F.lit("rejected").alias("report"), F.lit(1).alias("section"),
                                      F.col("reason").alias("k1"), nothing.alias("k2"), F.col("reason").alias("line"))
    write_reports(lines.unionByName(reasons), output, stamp)
    _note(spark, output, f"_finished-{stamp}")
    return lines.select("file", "report", "line")


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows from a Parquet table (its name ends in ``.parquet``), a GraphML file or a folder of them."""
    if path.rstrip("/").endswith(".parquet"):
        return graphml.read_elements(spark, path)
    return graphml.read_graphml_files(spark, path)


def run(spark: SparkSession, path: str, output: str, stamp: str | None = None, hub: str = DEFAULT_HUB) -> DataFrame:
    """Run the whole job; returns the lines written as ``file, report, line``.

    Raises ``ValueError`` before any query if ``path`` is a single GraphML file
    that is malformed or has violations.
    """
    files = load_files(read_input(spark, path))
    if not path.endswith(".parquet") and is_file(spark, path):
        reasons = [row["reason"] for row in files.rejected().limit(5).collect()]
        if reasons:
            raise ValueError(f"{path}: {'; '.join(reasons)}")
    return write_all(files, output, stamp, hub)


def summarise(files: LoadedFiles, lines: DataFrame) -> DataFrame:
    """One row per document: whether it was loaded, and the sizes of its graph and reports.

    ``status`` is ``malformed``, ``invalid`` (it has violations) or ``loaded``;
    the counts are null unless loaded.
    """
    bad = files.violations.select("file").distinct().withColumn("bad", F.lit(True))
    bodies = lines.groupBy("file").agg((F.count_if(F.col("report") == "b1") - 1).alias("itineraries"),
                                       (F.count_if(F.col("report") == "b2") - 1).alias("groups"))
    status = F.when(~F.col("complete"), "malformed").when(F.col("bad"), "invalid").otherwise("loaded")
    loaded = F.col("status") == "loaded"
    return files.status.join(bad, "file", "left").withColumn("status", status).join(bodies, "file", "left").select(
        "file", "status", F.when(loaded, F.col("nodes")).alias("vertices"), F.when(loaded, F.col("edges")).alias("edges"),
        "itineraries", "groups")


def main(argv: list[str]) -> None:
    spark = SparkSession.builder.appName("aerograph-report-job").getOrCreate()
    run(spark, argv[1], argv[2])
    spark.stop()


if __name__ == "__main__":
    main(sys.argv)
