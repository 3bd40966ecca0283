"""Exact nearest vectors by vector-approximation files.

Each block of vectors has an approximation: per component the number of a
cell, one byte.  A scan of the cells bounds every score; the vectors themselves
are then read in order of their bounds until no other can be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.vector_blocks import (
    BLOCK_SCHEMA,
    NOTHING,
    Block,
    best_rows,
    pack_vectors,
    query_slices,
    search_blocks,
    some_blocks,
)
from aerograph.plans import materialise

_READ = 128
FOUND = "query_id long, vec_id long, score long"


def cell_numbers(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The cell of each component as one byte, and the width of the cells, a power of two."""
    width = 1
    while len(vectors) and max(-vectors.min(), vectors.max() + 1) > 128 * width:
        width *= 2
    return np.floor(vectors / width).astype(np.int8), width


def add_cells(batches):
    """Packed blocks with their approximations, ``cells`` and ``cell_width``."""
    for batch in batches:
        cells, widths = [], []
        for width, vectors in zip(batch.column("width").to_pylist(), batch.column("vectors").to_pylist(), strict=True):
            numbers, cell = cell_numbers(np.frombuffer(vectors, np.int32).reshape(-1, width))
            cells.append(numbers.tobytes())
            widths.append(cell)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cells, pa.binary()), pa.array(widths, pa.int64())],
            [*batch.schema.names, "cells", "cell_width"])


def score_bounds(cells: np.ndarray, width: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every query with every row of cells."""
    edge = queries @ (cells.astype(np.float64) * width).T
    return (edge + np.minimum(queries, 0).sum(1)[:, None] * (width - 1),
            edge + np.maximum(queries, 0).sum(1)[:, None] * (width - 1))


def read_best(query: np.ndarray, upper: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              candidates: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``top`` best candidates, read from the greatest upper bound down.

    Reading ends when the last of the best scores is above all bounds to come.
    """
    order = candidates[np.argsort(-upper[candidates], kind="stable")]
    rows, scores = order[:0], upper[:0]
    for start in range(0, len(order), _READ):
        if len(rows) == top and scores[-1] > upper[order[start]]:
            break
        read = order[start:start + _READ]
        rows, scores = np.concatenate([rows, read]), np.concatenate([scores, vectors[read] @ query])
        best = best_rows(scores, ids[rows], top)
        rows, scores = rows[best], scores[best]
    return rows, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    top: int = 5, scale: int = 256) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the greatest inner product, for every row of ``queries``.

    Components count as ``floor(scale * x)``, so scores are whole numbers.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    row with the query's own id is no result.  Ids are whole numbers.  Vectors
    that are null, empty, or hold null or non-finite components take no part,
    nor do those whose scores could exceed exact double precision; vectors of
    different length are not compared.  Of queries that repeat an id one counts;
    repeated rows of ``vectors`` are results of their own.  Other columns are ignored.
    """
    rows = vectors.select(F.lit(0).alias("part"), F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    blocks = materialise(pack_vectors(rows, scale).mapInArrow(add_cells, f"{BLOCK_SCHEMA}, cells binary, cell_width long"),
                         "approximations")
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).dropDuplicates(["id"])
    asked = materialise(asked, "queries")

    def search(row: dict, block: Block, asked: Block) -> list[np.ndarray]:
        cells = np.frombuffer(row["cells"], np.int8).reshape(-1, row["width"])
        lower, upper = score_bounds(cells, row["cell_width"], asked.vectors)
        own = asked.ids[:, None] == block.ids
        lower[own] = upper[own] = -np.inf
        floor = np.where(asked.tags[0] == NOTHING, -np.inf, asked.tags[0])
        if len(block.ids) >= top:
            floor = np.maximum(floor, np.partition(lower, len(block.ids) - top, 1)[:, len(block.ids) - top])
        near = (upper >= floor[:, None]) & ~own
        found = [[], [], []]
        for i in np.flatnonzero(near.any(1)):
            best, scores = read_best(asked.vectors[i], upper[i], block.vectors, block.ids, np.flatnonzero(near[i]), top)
            for column, values in zip(found, (np.full(len(best), asked.ids[i]), block.ids[best], scores), strict=True):
                column.append(values.astype(np.int64))
        return [np.concatenate(column) if column else np.empty(0, np.int64) for column in found]

    first = search_blocks(some_blocks(blocks), query_slices(asked.withColumn("floor", F.lit(None).cast("long")), scale),
                          search, FOUND)
    floors = first.groupBy(F.col("query_id").alias("id")).agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(top - 1)).alias("floor"))
    found = search_blocks(blocks, query_slices(asked.join(floors, "id", "left"), scale), search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= top)
