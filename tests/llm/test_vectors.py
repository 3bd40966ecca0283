"""Searches and whitening of vectors against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from aerograph.llm.exact_search import cell_numbers, nearest_vectors, score_bounds
from aerograph.llm.hard_negatives import fit_tree, leaf_blocks, measure_tree, mine_hard_negatives
from aerograph.llm.spectrum import count_above, leading_eigenpairs
from aerograph.llm.split_tree import SplitTree
from aerograph.llm.vector_blocks import Block
from aerograph.llm.whitening import deviations, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, part string, score string, rank string"


def _clusters(seed: int = 1, size: int = 700, width: int = 6) -> np.ndarray:
    """Vectors around a few centres, some of them equal."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(7, width))[rng.integers(0, 7, size)] + rng.normal(size=(size, width)) * 0.1
    rows[50:90] = rows[50]
    return rows


ODD = [None, [], [None] * 6, [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf"), 0, 0, 0, 0, 0], [1e200] * 6]


def _table(spark, rows, labels=None):
    """The vectors, odd ones that take no part, and columns whose names clash with those the operators use."""
    labels = labels if labels is not None else [i % 3 for i in range(len(rows))]
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v], None if g is None else int(g), "x", "y", "z", "w")
            for i, (v, g) in enumerate(zip([*rows, *ODD], [*labels, *[1] * len(ODD)], strict=True))]
    return spark.createDataFrame([(None, [1.0] * 6, 1, *"abcd"), *rows], SCHEMA).repartition(5)


def _best(scores, ids, top):
    return sorted(zip(-scores, ids, strict=True))[:top]


def test_nearest_vectors_match_all_pairs(spark):
    rows = _clusters()
    whole = np.floor(256 * rows).astype(int)
    table = _table(spark, rows)
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"))
    expected = set()
    for q in range(0, len(rows), 10):
        others = np.array([i for i in range(len(rows)) if i != q])
        expected |= {(q, k, int(i), int(-s)) for k, (s, i) in enumerate(_best(whole[others] @ whole[q], others, 5), 1)}
    found = [tuple(r) for r in found.collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_nearest_of_few_or_no_vectors(spark):
    table = _table(spark, [[1.0] * 6, [2.0] * 6, [3.0, 4.0]])
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id < 3")).orderBy("query_id").collect()] == [
        (0, 1, 1, 6 * 256 * 512), (1, 1, 0, 6 * 256 * 512)]
    assert nearest_vectors(table.limit(0), table).isEmpty()
    assert nearest_vectors(table, table.limit(0)).isEmpty()


def test_cells_bound_every_score():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-700, 700, (50, 9)), rng.integers(-300, 300, (20, 9)).astype(float)
    cells, width = cell_numbers(rows)
    lower, upper = score_bounds(cells, width, queries)
    scores = queries @ rows.T
    assert width == 8 and (lower <= scores).all() and (scores <= upper).all()


def _hard_negatives(rows, labels, anchors):
    whole = np.floor(256 * rows).astype(int)
    ids = np.arange(len(rows))
    found = set()
    for a in anchors:
        scores = whole @ whole[a]
        same = [i for i in ids if labels[i] == labels[a] and i != a]
        other = np.array([i for i in ids if labels[i] not in (None, labels[a])])
        for p, positive in _best(scores[same], same, 5) if labels[a] is not None else []:
            inside = other[(50 * -p <= 100 * scores[other]) & (100 * scores[other] <= 95 * -p)]
            found |= {(int(a), int(positive), k, int(i), int(-p), int(-s))
                      for k, (s, i) in enumerate(_best(scores[inside], inside, 3), 1)}
    return found


def test_hard_negatives_match_all_pairs(spark):
    rows = _clusters(3)
    labels = [None if i % 31 == 5 else i % 4 for i in range(len(rows))]
    table = _table(spark, rows, labels)
    found = [tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 7 = 0")).collect()]
    expected = _hard_negatives(rows, labels, range(0, len(rows), 7))
    assert set(found) == expected and len(found) == len(expected) > 300


def test_hard_negatives_of_few_or_no_vectors(spark):
    table = _table(spark, [[1.0] * 6, [1.0] * 6], [1, 2])
    assert mine_hard_negatives(table, table.where("vec_id < 2")).isEmpty()
    assert mine_hard_negatives(table.limit(0), table.limit(0)).isEmpty()


def test_tree_rules_out_leaves_but_no_row(spark):
    rows = np.floor(256 * _clusters(4)).astype(float)
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "id long, vector array<double>, label long")
    tree = fit_tree(table, 1, ways=4)
    blocks = leaf_blocks(table, tree, 1)
    measure_tree(tree, blocks)
    visited = missed = pairs = 0
    for row in blocks.collect():
        block = Block(row.width, row.ids, row.tags, row.vectors)
        scores = rows @ block.vectors.T
        least, greatest = np.quantile(rows @ rows.T, [0.97, 0.99], axis=1)
        may = tree.may_hold(row.part, rows, least, greatest)
        holds = ((scores >= least[:, None]) & (scores <= greatest[:, None])).any(1)
        visited, missed, pairs = visited + may.sum(), missed + (holds & ~may).sum(), pairs + len(rows)
    assert missed == 0 and visited < 0.6 * pairs


def test_tree_of_equal_rows():
    tree = SplitTree(np.ones((20, 3)), 4, 2)
    assert set(tree.leaves(np.vstack([np.ones((3, 3)), np.zeros((2, 3))])).tolist()) == {0}


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 1]), np.zeros((3, 3)), np.ones((6, 6)), np.array([[2.0]]), np.cov(_clusters(5).T),
    np.diag([1.0, 1 - 1e-9, 1 - 2e-9, 0.5, 0.2]),
], ids=["equal", "zero", "one direction", "one number", "clusters", "close"])
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    size = max(expected[0], 1e-9)
    assert np.abs(values - expected).max() < 1e-13 * size
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * size


def test_counts_above_a_shift():
    rng = np.random.default_rng(6)
    for _ in range(30):
        a = rng.integers(-2, 3, (7, 7)).astype(float)
        a += a.T
        values = np.linalg.eigvalsh(a)
        for shift in (-1.03, 0.017, 2.041):
            assert count_above(a, shift) == (values > shift).sum()


def test_whitened_vectors(spark):
    rows = _clusters(7) * [3, 1, 2, 0.5, 4, 1]
    whole = np.floor(1024 * rows)
    n, gaps = len(rows), whole - whole.mean(0)
    found = whiten_vectors(_table(spark, rows).where("vec_id IS NOT NULL"), components=4).orderBy("vec_id", "component").collect()
    values, axes = np.linalg.eigh(gaps.T @ gaps / n)
    expected = gaps @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in found]).reshape(n, 4)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(got.T @ got / n - np.eye(4)).max() < 1e-9 and found[0].identity_error < 1e-9
    assert [r.explained for r in found[:4]] == pytest.approx((values[::-1] / values.sum())[:4])
    sums = [int(x) for x in whole.sum(0)]
    assert [r.deviation for r in found[::4]] == [sum((n * int(x) - s)**2 for x, s in zip(r, sums, strict=True)) for r in whole]


def test_whitening_of_equal_or_no_vectors(spark):
    found = whiten_vectors(_table(spark, [[1.0] * 6] * 3)).collect()  # and the row without an id
    assert len(found) == 24 and {(r.whitened, r.deviation, r.explained) for r in found} == {(None, 0, 0.0)}
    assert whiten_vectors(_table(spark, []).where("vec_id IS NOT NULL")).isEmpty()


def test_deviation_beyond_a_long():
    assert deviations(np.array([[3.0], [1e6]]), 1 << 20, np.array([0])) == [9 << 40, None]
