"""Nearest-neighbour votes equal a search over all pairs."""

from collections import Counter

import numpy as np
import pytest

from eventide.operators import neighbours as N


def vote(points, labels, row, k):
    d = N.distances(row[None], points)[0]
    near = labels[d <= np.sort(d)[min(k, len(d)) - 1]]
    label, votes = min(Counter(near.tolist()).items(), key=lambda c: (-c[1], c[0]))
    return label, votes / len(near)


@pytest.mark.parametrize("cell_points", [25, 2000])
def test_votes_with_ties_equal_brute_force(spark, monkeypatch, cell_points):
    monkeypatch.setattr(N, "CELL_POINTS", cell_points)
    monkeypatch.setattr(N, "BLOCK_POINTS", 30)
    monkeypatch.setattr(N, "BLOCK_VISITORS", 40)
    draw = np.random.default_rng(3)
    points = np.vstack([draw.integers(0, 4, (250, 3)) / 4.0, draw.random((250, 3)), np.tile([1.0, 0, 0], (200, 1))])  # many equal distances
    labels = draw.integers(0, 5, len(points))
    rows = np.vstack([draw.integers(0, 4, (100, 3)) / 4.0, draw.random((100, 3)), [[1.0, 0, 0]], [[50.0, 50, -50]]])
    train = spark.createDataFrame([(*map(float, p), int(c)) for p, c in zip(points, labels)], "a double, b double, c double, kind int")
    test = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "id int, a double, b double, c double")
    got = {r.id: (r.kind, r.share) for r in N.knn_vote(train, test, ["a", "b", "c"], "id", "kind").collect()}
    assert got == {i: pytest.approx(vote(points, labels, r, 7)) for i, r in enumerate(rows)}


def test_far_cells_are_skipped():
    draw = np.random.default_rng(5)
    pivots = draw.random((200, 3)) * 100
    cells = N.Cells(pivots, np.full(200, 50), np.tile(np.linspace(0.1, 1, 7), (200, 1)), np.full(200, 3.0))
    assert cells.candidates(pivots + 0.1, 7).mean() < 0.05


def test_few_or_no_train_rows(spark):
    test = spark.createDataFrame([(1, 0.5), (2, 9.0)], "id int, a double")
    one = spark.createDataFrame([(0.0, "x"), (3.0, "x")], "a double, kind string")
    assert {tuple(r) for r in N.knn_vote(one, test, ["a"], "id", "kind").collect()} == {(1, "x", 1.0), (2, "x", 1.0)}
    assert N.knn_vote(one.limit(0), test, ["a"], "id", "kind").count() == 0
