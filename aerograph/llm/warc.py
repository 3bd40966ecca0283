"""Web archives: writing and reading WARC records, and assembling captures from them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.plans import materialise

VERSION = "WARC/1.1\r\n"
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_head string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary payload in base 32, as archives write it (without the ``sha1:`` prefix)."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four of base 32; conv() counts those 0-9A-V.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(payloads: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``id_col, refers_to`` of every payload that an earlier row (by ``id_col``) holds too.

    Equal payloads are found by digest; counts and smallest ids are combined
    before the shuffle, so one payload may fill any share of the table.
    """
    rows = materialise(payloads.select(F.col(id_col).alias("id"), F.sha1(payload_col).alias("digest")), "digests")
    first = rows.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return rows.join(first.where(F.col("n") > 1), "digest").where(F.col("id") != F.col("refers_to")).select(
        F.col("id").alias(id_col), "refers_to"
    )


def write_warc(records: DataFrame, folder: str, records_per_file: int = 100_000) -> None:
    """Write records (columns of ``RECORD_SCHEMA``) as gzip-compressed WARC files.

    ``http_head`` is the head of the HTTP message with its closing blank line,
    or null for records that hold no HTTP message.  Null header fields are left
    out; a null payload is empty.  Spark's text writer sends the bytes as they
    are and commits a file only when its task has succeeded.
    """
    head = F.coalesce(F.col("http_head"), F.lit(""))
    payload = F.coalesce(F.col("payload"), F.lit(b""))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http_type = F.when(F.col("record_type") == "request", "request").otherwise("response")
    content_type = F.when(F.col("http_head").isNull(), "application/warc-fields").otherwise(
        F.concat(F.lit("application/http; msgtype="), http_type))
    links = F.array_join(F.transform(F.coalesce("concurrent_to", F.array().cast("array<string>")),
                                     lambda r: F.concat(F.lit("WARC-Concurrent-To: "), r, F.lit("\r\n"))), "")
    record = F.concat(
        F.lit(VERSION), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("target_uri")), links,
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("Content-Type", content_type),
        field("Content-Length", (F.octet_length(head) + F.octet_length(payload)).cast("string")),
        F.lit("\r\n"), head, payload.cast("string"),
    )
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all gzip-compressed WARC files in ``folder``, as ``RECORD_SCHEMA`` has them.

    Files are streamed record by record, so their size doesn't matter.  They
    are cut where the version line stands; a payload that holds that line
    itself is put together again by its record's length.  A record that its
    file breaks off is left out.  Blocks that are no HTTP message are payload
    as a whole.
    """
    chunks = spark.read.option("lineSep", VERSION).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("chunk")
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
            ("date", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
            ("payload_digest", pa.string()), ("http_head", pa.string()), ("payload", pa.binary()),
        ])
        current, parts, missing = None, [], 0
        for batch in batches:
            rows = []
            for file, chunk in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if file != current or missing <= 0:
                    current, parts, missing = file, [], _block_end(chunk)
                else:
                    parts.append(VERSION.encode())
                    missing -= len(VERSION)
                parts.append(chunk)
                missing -= len(chunk)
                if missing <= 0 and chunk:
                    rows.append(_record(b"".join(parts)))
            yield pa.RecordBatch.from_pylist([r for r in rows if r], schema)

    return chunks.mapInArrow(parse, RECORD_SCHEMA)


def _fields(head: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def _block_end(chunk: bytes) -> int:
    """Bytes from a record's first field to the end of its block."""
    head, blank, _ = chunk.partition(b"\r\n\r\n")
    return len(head) + len(blank) + int(dict(_fields(head)).get("content-length") or 0)


def _record(text: bytes) -> dict | None:
    head, blank, block = text.partition(b"\r\n\r\n")
    if not blank:
        return None
    pairs = _fields(head)
    fields = dict(pairs)
    block = block[: int(fields.get("content-length") or 0)]
    http_head = None
    if fields.get("content-type", "").startswith("application/http"):
        http_head, blank, block = block.partition(b"\r\n\r\n")
        http_head = (http_head + blank).decode("utf-8", "replace")
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "http_head": http_head, "payload": block,
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, from records that name each other as concurrent.

    A capture is a response, revisit or resource record; its columns are those
    of ``RECORD_SCHEMA`` (without ``concurrent_to``) and ``capture_id``, with
    ``requests`` and ``metadata`` as arrays of records.  Either side may name
    the other, and metadata may name the request instead.  Records that lead
    to no capture are nested in a row of their own without capture columns.
    The archives are read twice: for the links and the small records, and for
    the captures, whose payloads move once, when the row is put together.
    """
    is_capture = F.coalesce(F.col("record_type").isin(*CAPTURE_TYPES), F.lit(False))
    aside = materialise(records.select(
        "record_id", "record_type", "date", "concurrent_to", is_capture.alias("is_capture"),
        F.when(~is_capture, F.col("http_head")).alias("http_head"),
        F.when(~is_capture, F.col("payload")).alias("payload"),
    ), "archive-links")
    named = aside.select("record_id", "is_capture", F.explode("concurrent_to").alias("other"))
    links = named.where(~F.col("is_capture")).select("record_id", "other").unionByName(
        named.where("is_capture").select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))
    )
    captures = aside.where("is_capture").select(F.col("record_id").alias("other"), F.lit(True).alias("found"))
    marked = links.join(captures.distinct(), "other", "left")
    direct = marked.where("found").groupBy("record_id").agg(F.min("other").alias("capture_id"))
    onward = marked.where(F.col("found").isNull()).join(
        direct.select(F.col("record_id").alias("other"), F.col("capture_id").alias("via")), "other", "left"
    ).groupBy("record_id").agg(F.min("via").alias("via"), F.min("other").alias("other"))
    part = F.struct("record_id", "date", "http_head", "payload")
    parts = (
        aside.where(~F.col("is_capture")).join(direct, "record_id", "left").join(onward, "record_id", "left")
        .groupBy(F.coalesce("capture_id", "via", "other", "record_id").alias("capture_id")).agg(
            F.sort_array(F.collect_list(F.when(F.col("record_type") == "request", part))).alias("requests"),
            F.sort_array(F.collect_list(F.when(F.col("record_type") != "request", part))).alias("metadata"),
        )
    )
    main = records.where(is_capture).withColumn("capture_id", F.col("record_id")).drop("concurrent_to")
    return main.join(parts, "capture_id", "full")
