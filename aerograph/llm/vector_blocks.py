"""Vectors packed into blocks, so that tasks compare a set of queries with all rows by matrix products.

Components are scaled to whole numbers.  Scores are inner products, worked out
in double precision, which is exact for them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.plans import materialise

BLOCK_ROWS = 4096
_SLICES = 32
_LARGEST_NORM = 1 << 50
BLOCK_SCHEMA = "width int, part long, ids binary, tags binary, vectors binary"
_ARROW = pa.schema([("width", pa.int32()), ("part", pa.int64()), ("ids", pa.binary()), ("tags", pa.binary()),
                    ("vectors", pa.binary())])
NOTHING = np.iinfo(np.int64).min


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: places in ``column``, and ``floor(scale * component)`` as doubles.

    Vectors that are null or empty, hold null or non-finite components, or are
    so long that inner products could be inexact are left out.
    """
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        with np.errstate(all="ignore"):
            rows = np.floor(values.astype(np.float64).reshape(-1, width) * scale)
            usable = (rows**2).sum(1) < _LARGEST_NORM
        yield at[usable], rows[usable]


class Block:
    """Rows of one block in order of their ids: ``ids``, ``tags`` (a row per tag) and ``vectors``."""

    def __init__(self, width: int, ids: bytes, tags: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.tags = np.frombuffer(tags, np.int64).reshape(-1, len(self.ids))
        self.vectors = np.frombuffer(vectors, np.int32).reshape(-1, width).astype(np.float64)


def pack_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Blocks of up to 4,096 rows of ``rows``, which has ``part, id, vector`` and then the tags.

    Every block holds vectors of one length and one ``part``; rows of a part
    should lie together.  ``part``, ``id`` and tags are whole numbers; a null
    tag becomes ``NOTHING``, and rows without an id are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids, *tags = (pc.fill_null(batch.column(i), NOTHING).to_numpy(zero_copy_only=False)
                                for i in range(batch.num_columns) if i != 2)
            tags = np.array(tags, np.int64).reshape(-1, len(ids))
            blocks = []
            for at, vectors in whole_vectors(batch.column(2), scale):
                order = np.lexsort((ids[at], part[at]))
                starts = np.flatnonzero(np.diff(part[at][order], prepend=np.nan) != 0)
                for run in np.split(order, starts[1:]):
                    for start in range(0, len(run), BLOCK_ROWS):
                        own = run[start:start + BLOCK_ROWS]
                        blocks.append((vectors.shape[1], part[at[own[0]]], ids[at[own]].tobytes(),
                                       tags[:, at[own]].tobytes(), vectors[own].astype(np.int32).tobytes()))
            if blocks:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(zip(*blocks, strict=True), _ARROW, strict=True)], schema=_ARROW)

    first, key, vector, *tags = rows.columns
    whole = [F.col(c).cast("long").alias(c) for c in tags]
    return rows.where(F.col(key).isNotNull()).select(
        F.col(first).cast("long"), F.col(key).cast("long"), vector, *whole).mapInArrow(pack, BLOCK_SCHEMA)


def query_slices(queries: DataFrame, scale: int) -> DataFrame:
    """The queries ``id, vector`` and tags, packed into full blocks."""
    count = queries.count()
    spread = queries.repartition(max(1, math.ceil(count / BLOCK_ROWS)))
    return materialise(pack_vectors(spread.select(F.lit(0).alias("part"), "*"), scale).withColumn(
        "slice", F.monotonically_increasing_id()), "query-slices")


def search_blocks(blocks: DataFrame, slices: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Rows of ``search(row, block, queries)`` for each block and each slice of queries of the same vector length.

    ``row`` holds the further columns of the block; ``search`` returns arrays for the
    columns of ``schema``.  The queries travel to the blocks, at most 32 slices
    at a time, so neither a task nor the driver holds more of them, and the
    blocks stay where they are.
    """
    more = [c for c in blocks.columns if c not in ("width", "ids", "tags", "vectors")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["width"], row["ids"], row["tags"], row["vectors"])
                queries = Block(row["width"], row["query_ids"], row["query_tags"], row["query_vectors"])
                found = search(row, block, queries)
                if len(found[0]):
                    names = [column.split()[0] for column in schema.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names)

    numbers = sorted(r["slice"] for r in slices.select("slice").collect())
    found = None
    for start in range(0, max(1, len(numbers)), _SLICES):
        some = slices.where(F.col("slice").isin(numbers[start:start + _SLICES])).select(
            "width", *[F.col(c).alias(f"query_{c}") for c in ("ids", "tags", "vectors")])
        part = blocks.select("width", "ids", "tags", "vectors", *more).join(F.broadcast(some), "width").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def some_blocks(blocks: DataFrame) -> DataFrame:
    """About the square root of the number of blocks: enough for a first bound on the best scores."""
    share = max(1, math.isqrt(blocks.count()))
    return blocks.where(F.pmod(F.xxhash64("ids"), F.lit(share)) == 0)


def best_rows(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` greatest scores, equal ones by smaller id."""
    if len(scores) > top:
        least = np.partition(scores, len(scores) - top)[len(scores) - top]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:top]]
    return np.lexsort((ids, -scores))
