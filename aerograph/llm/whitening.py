"""Whitening of embeddings on their leading principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.spectrum import leading_eigenpairs
from aerograph.llm.vector_blocks import whole_vectors

_LONG = (1 << 63) - 1


def _sum_cells(rows: DataFrame, vector_col: str, scale: int, measure: Callable[[np.ndarray], np.ndarray], width: int | None = None) -> dict:
    """Sums over all vectors of the matrix that ``measure`` makes of some of them: ``{(width, i, j): sum}``.

    Each task adds up its own matrices first, so what is shuffled depends on the width alone.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, vectors in whole_vectors(batch.column(0), scale):
                own = vectors.shape[1]
                if width in (None, own) and len(vectors):
                    sums[own] = sums.get(own, 0) + measure(vectors)
        for own, matrix in sums.items():
            i, j = np.indices(matrix.shape)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(matrix.size, own)), pa.array(i.ravel()), pa.array(j.ravel()),
                                              pa.array(matrix.ravel())], ["width", "i", "j", "value"])

    cells = rows.select(vector_col).mapInArrow(add, "width long, i long, j long, value double")
    return {(r.width, r.i, r.j): r.value for r in cells.groupBy("width", "i", "j").agg(F.sum("value").alias("value")).collect()}


def _matrix(cells: dict, width: int, shape: tuple[int, int]) -> np.ndarray:
    return np.array([[cells[width, i, j] for j in range(shape[1])] for i in range(shape[0])])


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(n * x - sum)**2`` over the components of each row; None beyond a long."""
    gaps = n * rows.astype(np.int64) - sums
    if int(np.abs(gaps).max(initial=0)) ** 2 * gaps.shape[1] <= _LONG:
        return (gaps**2).sum(1).tolist()
    return [d if d <= _LONG else None for d in (gaps.astype(object)**2).sum(1).tolist()]


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8,
                   scale: int = 1024) -> DataFrame:
    """Every vector on the leading principal components, each scaled to variance 1.

    Components of vectors count as ``floor(scale * x)``.  One row per vector and
    principal component, numbered from 1 by falling variance: ``id_col,
    component, n`` (vectors in all), ``deviation`` (squared distance from the
    mean times ``n * n``, exact; null beyond a long), ``whitened, explained``
    (the component's share of the variance) and ``identity_error``, the largest
    difference between the measured covariance of the whitened values and the
    identity.

    Sums over the table are taken in the tasks; only matrices of the vectors'
    width reach the driver.  Vectors that are null, empty, or hold null or
    non-finite components are left out, as are those of another length than
    most.  A component without variance has null ``whitened``.  Repeated rows
    and rows with a null id count each; other columns are ignored.
    """
    key = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    totals = _sum_cells(vectors, vector_col, scale, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]))
    counts = {width: int(n) for (width, i, j), n in totals.items() if (i, j) == (1, 0)}
    if not counts:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = max(counts, key=lambda w: (counts[w], w))
    n, sums = counts[width], _matrix(totals, width, (2, width))[0].astype(np.int64)
    # Centred on whole numbers, so that sums of products are exact in any order.
    centre = np.rint(sums / n)
    products = _sum_cells(vectors, vector_col, scale, lambda x: (x - centre).T @ (x - centre), width)
    aside = sums / n - centre
    covariance = _matrix(products, width, (width, width)) / n - np.outer(aside, aside)
    values, axes = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    varied = values > 1e-12 * total
    shares = values / total if total > 0 else values
    axes = np.where(varied[:, None], axes / np.sqrt(np.where(varied, values, 1))[:, None], np.nan)

    def whiten(x: np.ndarray) -> np.ndarray:
        return (x - centre - aside) @ axes.T

    measured = _matrix(_sum_cells(vectors, vector_col, scale, lambda x: whiten(x).T @ whiten(x), width), width, (len(axes),) * 2)
    error = float(np.abs(measured / n - np.eye(len(axes)))[np.ix_(varied, varied)].max(initial=0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in whole_vectors(batch.column(1), scale):
                if x.shape[1] == width and len(x):
                    each, whitened = len(axes), whiten(x).ravel()
                    size = len(x) * each
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(np.repeat(at, each))),
                        pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))), pa.array(np.full(size, n)),
                        pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), each))),
                        pa.array(whitened, mask=np.isnan(whitened)), pa.array(np.tile(shares, len(x))),
                        pa.array(np.full(size, error))], [column.split()[0] for column in schema.split(", ")])

    return vectors.select(id_col, vector_col).mapInArrow(rows, schema).withColumnRenamed("id", id_col)
