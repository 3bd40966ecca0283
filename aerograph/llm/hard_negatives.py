"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.sampling import draw
from aerograph.llm.split_tree import SplitTree
from aerograph.llm.vector_blocks import (
    BLOCK_ROWS,
    NOTHING,
    Block,
    best_rows,
    pack_vectors,
    query_slices,
    search_blocks,
    some_blocks,
    whole_vectors,
)
from aerograph.plans import materialise

_SAMPLE = 10_000
_ANY = 1 << 60


def fit_tree(rows: DataFrame, scale: int, ways: int = 8) -> SplitTree | None:
    """A tree for the commonest length of vector, fitted on about 10,000 of ``rows``."""
    count = rows.count()
    sample = rows.where(draw("id", min(1.0, _SAMPLE / max(count, 1)))).select("vector").toArrow().column(0).combine_chunks()
    groups = [vectors for _, vectors in whole_vectors(sample, scale) if len(vectors)]
    if not groups:
        return None
    depth = math.ceil(math.log(max(count / BLOCK_ROWS, ways), ways))
    return SplitTree(max(groups, key=len), ways, min(depth, 4))


def leaf_blocks(rows: DataFrame, tree: SplitTree | None, scale: int) -> DataFrame:
    """``rows`` (``id, vector, label``) packed by leaf; vectors of a length without a tree have part -1.

    Rows are dealt by leaf and id, so a leaf with a large share of them fills many tasks.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.full(batch.num_rows, -1)
            for at, vectors in whole_vectors(batch.column(1), scale):
                if tree is not None and vectors.shape[1] == tree.width:
                    part[at] = tree.leaves(vectors)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], ["part", "id", "vector", "label"])

    vector = rows.schema["vector"].dataType.simpleString()
    routed = rows.select("id", "vector", "label").mapInArrow(route, f"part long, id long, vector {vector}, label long")
    dealt = routed.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    return materialise(pack_vectors(dealt, scale), "leaf-blocks")


def measure_tree(tree: SplitTree, blocks: DataFrame) -> None:
    """Give the tree the distance ranges of all rows; they come as one row per split point and sibling."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for row in batch.to_pylist() for r in tree.measure(
                row["part"], np.frombuffer(row["vectors"], np.int32).reshape(-1, row["width"]).astype(float))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)],
                                                 ["level", "node", "point", "low", "high"])

    ranges = blocks.where("part >= 0").select("part", "width", "vectors").mapInArrow(
        measure, "level long, node long, point long, low double, high double")
    tree.add_ranges([tuple(r) for r in ranges.groupBy("level", "node", "point").agg(F.min("low"), F.max("high")).collect()])


def best_in_windows(tree: SplitTree | None, blocks: DataFrame, anchors: DataFrame, windows: list[tuple[Column, Column]],
                    same_label: bool, top: int, scale: int) -> DataFrame:
    """The ``top`` rows of the same or of other labels in each window of scores, for every anchor.

    ``anchors`` has ``id, vector, label``; ``windows`` are the least and
    greatest score, and a null means that an anchor lacks the window.
    Returns ``anchor_id, window, rank, vec_id, score``.
    """
    def search(row: dict, block: Block, asked: Block) -> list[np.ndarray]:
        least, greatest = asked.tags[1::2], asked.tags[2::2]
        there = (least != NOTHING) & (least <= greatest)
        lowest, highest = np.where(there, least, _ANY).min(0), np.where(there, greatest, -_ANY).max(0)
        wanted = there.any(0)
        if tree is not None and row["part"] >= 0:
            wanted &= tree.may_hold(row["part"], asked.vectors, lowest, highest)
        at = np.flatnonzero(wanted)
        scores = asked.vectors[at] @ block.vectors.T
        fitting = (asked.tags[0][at][:, None] == block.tags[0]) == same_label
        fitting &= asked.ids[at][:, None] != block.ids
        found = [[], [], [], []]
        for window in range(len(least)):
            inside = fitting & (scores >= least[window][at][:, None]) & (scores <= greatest[window][at][:, None])
            for i in np.flatnonzero(inside.any(1) & there[window][at]):
                rows = np.flatnonzero(inside[i])
                rows = rows[best_rows(scores[i][rows], block.ids[rows], top)]
                for column, values in zip(found, (np.full(len(rows), asked.ids[at[i]]), np.full(len(rows), window),
                                                  block.ids[rows], scores[i][rows]), strict=True):
                    column.append(values.astype(np.int64))
        return [np.concatenate(column) if column else np.empty(0, np.int64) for column in found]

    schema = "anchor_id long, window long, vec_id long, score long"
    bounds = [c.cast("long").alias(f"{end}{i}") for i, w in enumerate(windows) for end, c in zip(("least", "greatest"), w, strict=True)]
    asked = materialise(anchors.select("id", "vector", "label", *bounds), "anchors")
    first = search_blocks(some_blocks(blocks), query_slices(asked, scale), search, schema)
    floors = first.groupBy("anchor_id", "window").agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(top - 1)).alias("floor")).groupBy(
        F.col("anchor_id").alias("id")).agg(*[F.max(F.when(F.col("window") == i, F.col("floor"))).alias(f"floor{i}") for i in range(len(windows))])
    closer = [c for i in range(len(windows)) for c in (
        F.when(F.col(f"least{i}").isNotNull(), F.greatest(f"least{i}", f"floor{i}")).alias(f"least{i}"), F.col(f"greatest{i}"))]
    raised = asked.join(floors, "id", "left").select("id", "vector", "label", *closer)
    found = search_blocks(blocks, query_slices(raised, scale), search, schema)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.select("*", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for each of an anchor's best positives.

    An anchor's positives are the ``positives`` other rows of its label with the
    greatest inner product.  For each, the ``negatives`` best rows of other
    labels are returned whose score is at least ``least_percent`` and at most
    ``most_percent`` of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.  Components count as
    ``floor(scale * x)``; ties go to the smaller id.  A positive without such rows is left out.

    Ids and labels are whole numbers.  Rows with a null label or with a vector
    that is null, empty or holds null or non-finite components take no part;
    vectors of different length are not compared.  Of anchors that repeat an
    id one counts; other repeated rows count each.  Further columns are ignored.
    """
    def columns(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.col(label_col).cast("long").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")

    rows, asked = columns(vectors), materialise(columns(anchors).dropDuplicates(["id"]), "anchors")
    tree = fit_tree(rows, scale)
    blocks = leaf_blocks(rows, tree, scale)
    if tree is not None:
        measure_tree(tree, blocks)
    every = [(F.lit(-_ANY), F.lit(_ANY))]
    near = materialise(best_in_windows(tree, blocks, asked, every, True, positives, scale), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(
        *[F.max(F.when(F.col("rank") == i + 1, F.col("score"))).alias(f"score{i}") for i in range(positives)])
    # Whole numbers: the least score is rounded up, the greatest down.
    windows = [(-F.floor(-F.col(f"score{i}") * least_percent / 100), F.floor(F.col(f"score{i}") * most_percent / 100))
               for i in range(positives)]
    hard = best_in_windows(tree, blocks, asked.join(scores, "id"), windows, False, negatives, scale)
    return hard.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("score").alias("negative_score")).join(
        near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
