"""Near-duplicate embeddings by lattice hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.components import component_labels
from aerograph.plans import materialise

TABLES = 8
BLOCKS = 2
PROBES = 3
CELL_SIZE = 0.8
_MEMBERS = 1000


@lru_cache(maxsize=1)
def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead to a cell's neighbours."""
    whole = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            whole.append(step)
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.sum(np.array(s) < 0) % 2 == 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice to every row of 8 coordinates."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 in double precision, and which of them have a direction."""
    rows = np.array([[np.nan if v is None else v for v in row] for row in vectors], np.float64)
    top = np.abs(rows).max(1, initial=0)
    usable = np.isfinite(top) & (top > 0)
    rows = np.where(usable[:, None], rows, 0) / np.where(usable, top, 1)[:, None]
    return rows / np.where(usable, np.sqrt((rows**2).sum(1)), 1)[:, None], usable


def lattice_cells(rows: np.ndarray) -> np.ndarray:
    """Cell numbers of unit rows: per table the own cell, then the ``PROBES`` nearest neighbours.

    Each table projects a row on ``BLOCKS`` times 8 random directions and
    decodes each block to its lattice point.
    """
    n, width = rows.shape
    size = max(width, 8 * BLOCKS)
    rows = np.pad(rows, ((0, 0), (0, size - width)))
    steps = lattice_steps()
    random = np.random.default_rng(size)
    mix = random.integers(1, 1 << 62, (TABLES, 8 * BLOCKS + 1), np.int64) | 1
    cells = np.empty((n, TABLES, PROBES + 1), np.int64)
    for table in range(TABLES):
        turned = np.linalg.qr(random.normal(size=(size, size)))[0] * np.sqrt(size / 8) / CELL_SIZE
        points, moves, gains = [], [], []
        for block in range(BLOCKS):
            x = rows @ turned[:, 8 * block: 8 * block + 8]
            point = nearest_lattice_point(x)
            gain = (x - point) @ steps.T
            best = np.argsort(-gain, axis=1, kind="stable")[:, :PROBES]
            points.append(point)
            gains.append(np.take_along_axis(gain, best, 1))
            # Doubled coordinates are whole, so a cell's number is linear in its coordinates.
            moves.append((2 * steps).astype(np.int64)[best] @ mix[table, 8 * block: 8 * block + 8])
        own = (2 * np.concatenate(points, 1)).astype(np.int64) @ mix[table, :-1] + mix[table, -1]
        first = np.argsort(-np.concatenate(gains, 1), axis=1, kind="stable")[:, :PROBES]
        cells[:, table, 0] = own
        cells[:, table, 1:] = own[:, None] + np.take_along_axis(np.concatenate(moves, 1), first, 1)
    return cells


def _meeting_cell(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest cell that both rows list, as their own or as a neighbour, for arrays of pairs."""
    none = np.iinfo(np.int64).max
    lowest = np.full(len(a), none)
    for table in range(TABLES):
        for own in a[:, table].T:
            meets = (b[:, table] == own[:, None]).any(1)
            lowest = np.minimum(lowest, np.where(meets, own, none))
    return lowest


def links_in_cell(cell: int, rows: np.ndarray, cells: np.ndarray, weight: np.ndarray, part: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of a cell; returns each one's new links and a member of its group.

    A link is counted in the smallest cell where its ends meet, so that no
    pair has to be listed to count it once.  ``part`` is 0 or 1 where the cell
    is compared in parts and only links across count, and 2 throughout where
    all do.
    """
    near = rows @ rows.T >= threshold
    np.fill_diagonal(near, False)
    if part[0] != 2:
        near &= part[:, None] != part[None, :]
    a, b = np.nonzero(np.triu(near))
    links = np.zeros(len(rows), np.int64)
    for at in range(0, len(a), 100_000):
        x, y = a[at: at + 100_000], b[at: at + 100_000]
        here = _meeting_cell(cells[x], cells[y]) == cell
        np.add.at(links, x[here], weight[y[here]])
        np.add.at(links, y[here], weight[x[here]])
    group = np.arange(len(rows))
    while True:
        lower = np.minimum(group, np.where(near, group, len(rows)).min(1))
        if (lower == group).all():
            return links, group
        group = lower


def _cell_members(nodes: DataFrame) -> DataFrame:
    """``cell, part_a, part_b, members``: what has to be compared with each other.

    Cells with many members are dealt into parts, and every two parts meet in a
    row of their own, so no row holds more than about ``2 * _MEMBERS``.
    """
    entries = nodes.select("node", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = F.ceil(F.col("n") / _MEMBERS).cast("int")
    dealt = entries.join(sizes, "cell").select(
        "node", "cell", parts.alias("parts"), F.pmod(F.xxhash64("node", "cell"), parts).cast("int").alias("own"))
    placed = dealt.select("node", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    member = F.struct("node", "weight", F.when(F.col("own") == F.col("other"), 2).when(
        F.col("own") < F.col("other"), 0).otherwise(1).alias("part"), "vector", "cells")
    return placed.join(nodes, "node").groupBy(
        "cell", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b")
    ).agg(F.collect_list(member).alias("members"))


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine reaches ``threshold``, found by lattice hashing.

    Returns ``id_col, n_links, component_id, kept``: how many other vectors
    are linked directly, the smallest id reachable by links, and whether that
    is the row's own.  Vectors meet in every lattice cell that
    both lie in or look into; every meeting is verified in double precision.
    Equal vectors are one node with a weight, so copies cost nothing; links
    are counted in the tasks and only a tree of them is kept.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different length.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    copy = F.struct(F.size("v").alias("size"), F.xxhash64("v").alias("a"), F.hash("v").alias("b")).alias("copy")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).select(
        "id", "v", copy)
    distinct = rows.where(F.size("v") > 0).groupBy("copy").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("weight"), F.first("v").alias("v"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).to_pylist()
            for width in sorted({len(v) for v in values}):
                at = np.array([i for i, v in enumerate(values) if len(v) == width])
                unit, usable = unit_rows([values[i] for i in at])
                cells = lattice_cells(unit[usable]).reshape(usable.sum(), -1)
                taken = batch.take(pa.array(at[usable]))
                yield pa.RecordBatch.from_arrays(
                    [taken.column(0), taken.column(1), pa.array(list(unit[usable]), pa.list_(pa.float64())),
                     pa.array(list(cells), pa.list_(pa.int64()))], ["node", "weight", "vector", "cells"])

    nodes = materialise(distinct.select("node", "weight", "v").mapInArrow(
        place, f"node {id_type}, weight long, vector array<double>, cells array<long>"), "lattice")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                fields = members.values.flatten()
                node, weight, part = (fields[i] for i in range(3))
                n = len(node)
                unit = fields[3].flatten().to_numpy().reshape(n, -1)
                cells = fields[4].flatten().to_numpy().reshape(n, TABLES, -1)
                links, group = links_in_cell(cell, unit, cells, weight.to_numpy(), part.to_numpy(), threshold)
                tied = np.flatnonzero((links > 0) | (group != np.arange(n)))
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(tied)), pa.array(links[tied]), node.take(pa.array(group[tied]))],
                    ["node", "links", "tied_to"])

    found = materialise(_cell_members(nodes).select("cell", "members").mapInArrow(
        compare, f"node {id_type}, links long, tied_to {id_type}"), "links")
    labels = component_labels(found.select("node", "tied_to")).withColumnRenamed("id", "node")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("copy", "node").join(nodes.select("node", "weight"), "node").join(
        counts, "node", "left").join(labels, "node", "left").select(
        "copy", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "copy").join(known, "copy", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
