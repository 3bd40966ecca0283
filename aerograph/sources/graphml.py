"""GraphML extract files: reading, completeness, pivots, validation and catalogue.

Extract files land as rows of ``(file, seq, landed_at, text)``, or lie in a
folder as files.  A file is the document that its rows form when joined by
newlines in ``seq`` order; a row delivered twice is one row.  Tags, values and
elements may be laid out over lines in any way.

Rows are shuffled by file and sorted, and each document passes through the
standard XML parser as a stream (:mod:`aerograph.sources.markup`), so a task
holds one element at a time however large the file is.  XML can't be read from
the middle, so one document is one task's work; many documents share the tasks.

Node ids are local to their file, so the pivoted tables carry ``file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.plans import materialise
from aerograph.sources.files import file_system, is_file
from aerograph.sources.markup import read_documents

ELEMENTS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

# Numeric data keys and attributes, with the Spark type their text must parse to.
NUMERIC_KEYS = {"runways": "int", "longest": "int", "elev": "int", "lat": "double", "lon": "double",
                "dist": "int"}
NODE_STRING_KEYS = ["type", "code", "icao", "desc", "region", "country", "city", "author", "date", "labelV"]


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read landed extract rows from Parquet with the fixed schema."""
    return spark.read.schema(ELEMENTS_SCHEMA).parquet(path)


def read_graphml_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the GraphML file at ``path``, or of all files below that folder, as landed rows.

    ``file`` is the path below the folder.  Files are split into blocks like any text; ``seq`` restores the order of
    the lines by the block's place in the file and the line's place in the block.  Lines are bytes, whatever the file's
    encoding, and are decoded by the one that it declares when the document is read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    _, root = file_system(spark, path)
    folder = (root.getParent() if is_file(spark, path) else root).toUri().getRawPath()
    return lines.select(
        F.substring_index("_metadata.file_path", f"{folder.rstrip('/')}/", -1).alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("line")).alias("seq"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").cast("binary").alias("text"),
    )


DATA_TYPE = "array<struct<key string, value string>>"


def parsed_rows(elements: DataFrame, materialize: bool = True) -> DataFrame:
    """Node and edge elements of every file, and one row of kind ``document`` per file.

    Columns: file, landed_at, seq (the element's place in the file), kind,
    attrs, data; and for documents rows, nodes, edges, complete.  They are
    written to the shared checkpoint folder by default, since both the file
    checks and the element tables read them.
    """
    ordered = elements.select("file", F.unix_micros("landed_at").alias("landed"), "seq", "text").repartition(
        "file").sortWithinPartitions("file", "seq")
    parsed = ordered.mapInArrow(read_documents, (
        "file string, landed long, seq long, kind string, attrs struct<id string, source string, target string>, "
        f"data {DATA_TYPE}, rows long, nodes long, edges long, complete boolean"
    )).withColumn("landed_at", F.timestamp_micros("landed")).drop("landed")
    return materialise(parsed, "graphml") if materialize else parsed


def file_status(parsed: DataFrame) -> DataFrame:
    """One row per file: file, landed_at, rows (distinct seq), nodes, edges, complete."""
    return parsed.where(F.col("kind") == "document").select("file", "landed_at", "rows", "nodes", "edges", "complete")


# A decimal number with an optional exponent; no type suffixes and no hexadecimal digits.
DECIMAL = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)$"


def value(key: str) -> Column:
    """The text of an element's last ``data`` child with this key (NULL if none)."""
    return F.try_element_at(F.filter(F.col("data"), lambda d: d["key"] == key), F.lit(-1))["value"]


def number(text: Column, spark_type: str) -> Column:
    """Text read as a number after trimming white space; NULL when it is not one."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    cast = trimmed.try_cast(spark_type)
    if spark_type in ("int", "bigint"):
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), cast)
    return F.when(trimmed.rlike(DECIMAL), cast)


def _elements(parsed: DataFrame, status: DataFrame, kind: str, complete_only: bool = True) -> DataFrame:
    e = parsed.where(F.col("kind") == kind)
    if complete_only:
        e = e.join(status.where("complete").select("file"), "file", "left_semi")
    return e


def graphml_vertices(parsed: DataFrame, status: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Node elements of complete files with a valid integer id, as typed vertex rows; ``keep`` names further columns of ``parsed``."""
    nodes = _elements(parsed, status, "node").withColumn("_id", number(F.col("attrs")["id"], "bigint"))
    cols = [F.col("file"), *keep, F.col("_id").alias("id")]
    for name in ["type", "code", "icao", "desc", "region", "runways", "longest", "elev", "country",
                 "city", "lat", "lon", "author", "date", "labelV"]:
        v = value(name)
        cols.append((number(v, NUMERIC_KEYS[name]) if name in NUMERIC_KEYS else v).alias(name))
    return nodes.where(F.col("_id").isNotNull()).select(*cols)


def graphml_edges(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """Edge elements of complete files with valid id, source and target, as typed edge rows."""
    edges = _elements(parsed, status, "edge").select(
        "file", number(F.col("attrs")["id"], "bigint").alias("id"),
        number(F.col("attrs")["source"], "bigint").alias("src"),
        number(F.col("attrs")["target"], "bigint").alias("dst"),
        number(value("dist"), "int").alias("dist"), value("labelE").alias("labelE"),
    )
    return edges.where(F.col("id").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull())


def graphml_violations(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """Missing required fields and invalid numbers of node and edge elements of complete files."""
    def attr_checks(names):
        out = []
        for a in names:
            raw = F.col("attrs")[a]
            out.append(F.when(raw.isNull(), F.struct(F.lit(a).alias("field"), F.lit("missing").alias("problem"))))
            out.append(F.when(raw.isNotNull() & number(raw, "bigint").isNull(),
                              F.struct(F.lit(a).alias("field"), F.lit("invalid").alias("problem"))))
        return out

    def key_missing(k):
        return F.when(value(k).isNull(), F.struct(F.lit(k).alias("field"), F.lit("missing").alias("problem")))

    def key_invalid(k):
        v = value(k)
        return F.when(v.isNotNull() & number(v, NUMERIC_KEYS[k]).isNull(),
                      F.struct(F.lit(k).alias("field"), F.lit("invalid").alias("problem")))

    node_checks = [key_missing("labelV"), key_missing("type"), *attr_checks(["id"]),
                   *[key_invalid(k) for k in ["runways", "longest", "elev", "lat", "lon"]]]
    edge_checks = [key_missing("labelE"), *attr_checks(["id", "source", "target"]), key_invalid("dist")]
    rows = []
    for kind, checks in (("node", node_checks), ("edge", edge_checks)):
        e = _elements(parsed, status, kind)
        rows.append(e.select(
            "file", F.lit(kind).alias("kind"), F.col("attrs")["id"].alias("element_id"),
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"),
        ))
    out = rows[0].unionByName(rows[1])
    return out.select("file", "kind", "element_id", "v.field", "v.problem").distinct()


def graphml_scan_counts(parsed: DataFrame) -> DataFrame:
    """Data children per file, element kind and key, over whole elements of every file."""
    e = parsed.where(F.col("kind") != "document")
    return e.select("file", "kind", F.explode("data").alias("d")).groupBy(
        "file", "kind", F.col("d.key").alias("key")
    ).agg(F.count(F.lit(1)).alias("values"))


def region_of(file: Column) -> Column:
    return F.regexp_extract(file, r"(region-[0-9]+)", 1)


def release_of(file: Column) -> Column:
    return F.regexp_extract(file, r"([0-9]+\.[0-9]+)\.graphml$", 1)


def release_key(release: Column) -> Column:
    """A release ``R.RR`` as the comparable integer pair (R, RR); null for other texts."""
    parts = F.split(release, r"\.")
    major, minor = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    return F.when(major.isNotNull() & minor.isNotNull(), F.struct(major.alias("major"), minor.alias("minor")))


def graphml_release_catalog(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """One row per landed file: region, release, version record, landing time, counts, completeness."""
    versions = _elements(parsed, status, "node").where(value("labelV") == "version").groupBy("file").agg(
        F.min_by(F.struct(value("code").alias("c"), value("date").alias("d")), F.col("seq")).alias("v")
    )
    return status.join(versions, "file", "left").select(
        "file", region_of(F.col("file")).alias("region"), release_of(F.col("file")).alias("release"),
        F.col("v.c").alias("version_code"), F.col("v.d").alias("version_date"),
        "landed_at", F.col("nodes").cast("long"), F.col("edges").cast("long"), "complete",
    )


def late_releases(elements: DataFrame) -> DataFrame:
    """Files that landed after a newer release of their region had landed.

    Files whose path names no region or no release are left out.
    A window per region over its files (one row per file) keeps the greatest
    release landed strictly earlier.
    """
    files = elements.groupBy("file").agg(F.min("landed_at").alias("landed_at")).select(
        "file", "landed_at", region_of(F.col("file")).alias("region"),
        release_of(F.col("file")).alias("release"),
    ).withColumn("rk", release_key(F.col("release"))).where("region != '' AND rk IS NOT NULL")
    w = Window.partitionBy("region").orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
    before = files.withColumn("best", F.max(F.struct(F.col("rk"), F.col("release"))).over(w))
    return before.where(F.col("best").isNotNull() & (F.col("best.rk") > F.col("rk"))).select(
        "file", "release", "landed_at", F.col("best.release").alias("newest_before")
    )


def graphml_release_diff(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """Route pairs whose count changed between the two latest complete releases of a region.

    Files whose path names no region or no release are left out.
    """
    files = status.where("complete").select(
        "file", region_of(F.col("file")).alias("region"), release_of(F.col("file")).alias("release")
    ).withColumn("rk", release_key(F.col("release"))).where("region != '' AND rk IS NOT NULL")
    w = Window.partitionBy("region").orderBy(F.col("rk").desc(), F.col("file").desc())
    latest = files.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= 2)
    pair = latest.groupBy("region").agg(
        F.max(F.when(F.col("pos") == 1, F.col("release"))).alias("new_release"),
        F.max(F.when(F.col("pos") == 2, F.col("release"))).alias("old_release"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") == 2)
    chosen = latest.join(pair, "region").select("file", "region", "pos", "old_release", "new_release")
    routes = graphml_edges(parsed, status).where(F.col("labelE") == "route")
    counts = routes.join(chosen, "file").groupBy(
        "region", "old_release", "new_release", "src", "dst"
    ).agg(
        F.count_if(F.col("pos") == 1).alias("new_n"), F.count_if(F.col("pos") == 2).alias("old_n")
    )
    return counts.where(F.col("new_n") != F.col("old_n")).select(
        "region", "old_release", "new_release", "src", "dst",
        (F.col("new_n") - F.col("old_n")).cast("long").alias("change"),
    )


# Result SQL (DuckDB dialect, view ``graphml_elements``) stating what
# late_releases returns; the test-suite compares the DataFrame with it.
LATE_RELEASES_SQL = r"""
WITH f AS (
  SELECT file, min(landed_at) AS landed_at,
         regexp_extract(file, '(region-[0-9]+)', 1) AS region,
         regexp_extract(file, '([0-9]+\.[0-9]+)\.graphml$', 1) AS release
  FROM graphml_elements GROUP BY file),
k AS (SELECT *, CAST(split_part(release, '.', 1) AS INTEGER) AS ma,
             CAST(split_part(release, '.', 2) AS INTEGER) AS mi FROM f)
SELECT a.file, a.release, a.landed_at,
       (SELECT b.release FROM k b WHERE b.region = a.region AND b.landed_at < a.landed_at
        ORDER BY b.ma DESC, b.mi DESC LIMIT 1) AS newest_before
FROM k a
WHERE EXISTS (SELECT 1 FROM k b WHERE b.region = a.region AND b.landed_at < a.landed_at
              AND (b.ma > a.ma OR (b.ma = a.ma AND b.mi > a.mi)))
"""


def require_valid(violations: DataFrame) -> None:
    """Strict loading: raise ``ValueError`` if there is any violation, naming the first of them."""
    found = violations.limit(5).collect()
    if found:
        raise ValueError("invalid GraphML elements: " + "; ".join(str(row.asDict()) for row in found))


def load_graphml(spark: SparkSession, path: str, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the GraphML file or folder at ``path``, and the files that could not be read.

    The rows are those of :func:`graphml_vertices` and :func:`graphml_edges`
    together, told apart by ``kind``.  In strict mode a malformed file or a
    violation raises ``ValueError``.  Otherwise each unreadable file is listed
    as ``file, reason`` and the others are loaded.
    """
    parsed = parsed_rows(read_graphml_files(spark, path))
    status = file_status(parsed)
    unreadable = status.where("NOT complete").select("file", F.lit("not a well-formed document").alias("reason"))
    if strict:
        bad = [row["file"] for row in unreadable.limit(5).collect()]
        if bad:
            raise ValueError(f"malformed GraphML files: {', '.join(bad)}")
        require_valid(graphml_violations(parsed, status))
    vertices = graphml_vertices(parsed, status).withColumn("kind", F.lit("vertex"))
    edges = graphml_edges(parsed, status).withColumn("kind", F.lit("edge"))
    rows = vertices.unionByName(edges, allowMissingColumns=True)
    return rows.select("kind", "file", *[c for c in rows.columns if c not in ("kind", "file")]), unreadable
