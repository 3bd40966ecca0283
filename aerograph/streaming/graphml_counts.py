"""Live element counts per extract file, kind and label, as a streaming query.

Landed rows arrive as Parquet files in a folder.  The query drops rows
delivered twice (state keyed by ``(file, seq)``), reads each row with the
same Arrow-batched helper as the batch pipeline, and keeps a running count
per ``(file, kind, label)``.  Every micro-batch rewrites the complete counts
table, and the checkpoint in the shared folder makes a restart resume from
the last committed batch, so rows are neither lost nor counted twice.  No
watermark drops anything: files that land late count like any other.  The keys
seen so far therefore grow with the table; RocksDB keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.sources.graphml import DATA_TYPE, ELEMENTS_SCHEMA, value
from aerograph.sources.markup import read_single_rows


def element_label_counts(rows: DataFrame) -> DataFrame:
    """Whole node and edge elements per (file, kind, label) of a stream of rows."""
    whole = rows.dropDuplicates(["file", "seq"]).select("file", "text").mapInArrow(
        read_single_rows, f"file string, kind string, data {DATA_TYPE}")
    label = F.when(F.col("kind") == "node", value("labelV")).otherwise(value("labelE"))
    return whole.groupBy("file", "kind", label.alias("label")).agg(
        F.count(F.lit(1)).alias("elements")
    )


def run_stream_counts(spark: SparkSession, source_glob: str, output_path: str,
                      checkpoint_path: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Run the counting stream over every file available now and return the counts.

    ``source_glob`` names the landed Parquet files; ``output_path`` receives
    the counts table; ``checkpoint_path`` holds the stream's offsets and
    state and must be on shared storage.  Every micro-batch opens and saves all
    state, so one takes as many waiting files as ``bytes_per_trigger`` allows.
    """
    rows = (
        spark.readStream.schema(ELEMENTS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source_glob)
    )
    counts = element_label_counts(rows)

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    store = "spark.sql.streaming.stateStore"
    settings = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                # A batch then saves its changes only, not the whole state.
                f"{store}.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, setting in settings.items():
        spark.conf.set(name, setting)
    try:
        query = (
            counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, setting in before.items():
            spark.conf.unset(name) if setting is None else spark.conf.set(name, setting)
    return spark.read.parquet(output_path)
