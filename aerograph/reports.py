"""Text reports of the two headline queries, and a writer for them.

Fields are separated by a tab then a space; lines end in a newline; nothing
is quoted, trimmed or escaped; NULL texts print as ``null``.  The header is
written even when there are no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions import format_array, format_label, null_text
from aerograph.plans import cut_lineage, with_line_numbers

SEP = "\t "
ROUTE_HEADER = SEP.join(["CODE", "ORIGIN", "ROUTE"])
ELEVATION_HEADER = SEP.join(["CONTINENT", "COUNTRY", "ELEVATIONS"])


def _header(spark: SparkSession, text: str, **extra) -> DataFrame:
    row = {"line_no": 0, "line": text, **extra}
    schema = ", ".join(
        ["line_no long", "line string"] + [f"{k} string" for k in extra]
    )
    return spark.createDataFrame([tuple(row[k] for k in ["line_no", "line", *extra])], schema)


def route_report_lines(itineraries: DataFrame) -> DataFrame:
    """The route report as ``(line_no, line)``: header 0, then body lines 1.

    Body lines carry ``line_no`` 1; their order is free, so no global
    numbering is paid for.  Input columns: originCode, originCity, route.
    """
    body = itineraries.select(
        F.lit(1).cast("long").alias("line_no"),
        F.concat_ws(SEP, null_text("originCode"), null_text("originCity"), format_array("route")).alias("line"),
    )
    return _header(itineraries.sparkSession, ROUTE_HEADER).unionByName(body)


def elevation_report_lines(groups: DataFrame, country_label: str = "code") -> DataFrame:
    """The elevation report as ``(line_no, line)``; line 0 is the header.

    ``country_label`` picks the bracketed text after the country code:
    ``code`` prints the code twice (``US (US)``), ``name`` its name.
    """
    bracket = "countryCode" if country_label == "code" else "countryName"
    body = groups.select(
        "continentCode", "countryCode",
        F.concat_ws(
            SEP,
            format_label("continentCode", "continentName"),
            format_label("countryCode", bracket),
            format_array("airportElevations"),
        ).alias("line"),
    )
    numbered = with_line_numbers(body, ["continentCode", "countryCode"]).select("line_no", "line")
    return _header(groups.sparkSession, ELEVATION_HEADER).unionByName(numbered)


def write_report(lines: DataFrame, path: str, encoding: str = "UTF-8",
                 single_file: bool = True) -> None:
    """Write ``(line_no, line)`` rows as text in ``line_no`` order, overwriting.

    With ``single_file`` many tasks sort the rows, lines of equal number in any
    order; one task then copies them into a file, which is renamed to ``path``.  Otherwise ``path`` is a folder of part
    files whose names follow the order.  UTF-8 uses the text writer; other
    encodings (such as UTF-16BE, without byte-order mark) use the CSV writer
    on the single column with quoting and escaping switched off.
    """
    spark = lines.sparkSession
    ordered = lines.orderBy("line_no", F.xxhash64("line")).select("line")
    if single_file:
        ordered = cut_lineage(ordered).coalesce(1)
    target = f"{path}.parts-{uuid.uuid4().hex}" if single_file else path
    if encoding.upper().replace("-", "") == "UTF8":
        ordered.write.mode("overwrite").text(target)
    else:
        (ordered.write.mode("overwrite")
         .option("encoding", encoding).option("lineSep", "\n").option("sep", "\x01")
         .option("quote", "\x00").option("escape", "\x00").option("quoteAll", "false")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("emptyValue", "").csv(target))
    if single_file:
        _promote_single_part(spark, target, path)


def _promote_single_part(spark: SparkSession, folder: str, path: str) -> None:
    """Move the one part file of ``folder`` to ``path``, replacing it atomically.

    ``folder`` was created by this writer in this call and is removed after
    the move; the move is a file-system metadata operation, so no data passes
    through the driver.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    src_dir = hpath(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if not parts:
        empty = hpath(folder + "/part-empty")
        fs.create(empty, True).close()
        parts = [empty]
    dest = hpath(path)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dest.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], dest, opts)
    fs.delete(src_dir, True)
