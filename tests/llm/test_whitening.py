"""Whitening against a direct eigendecomposition, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from exomelake.llm.whitening import exact_deviation, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, whitened string"


def table(spark, points, more=()):
    rows = [(i, [float(c) for c in p], 5, "x") for i, p in enumerate(points)]
    return spark.createDataFrame([*rows, *[(i, v, 5, "x") for i, v in more]], SCHEMA)


def columns(rows, kept, count):
    found = np.zeros((kept, count))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
    return found


def test_components_equal_the_covariances_eigenvectors(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    points[:, 11] = points[:, 10]  # a dimension that adds nothing
    odd = [(900, None), (901, [float("nan")] * 12), (902, [1.0] * 11 + [None]), (903, [1.0] * 5), (904, []), (905, [3e38] * 12)]
    rows = whiten(table(spark, points, odd).repartition(5)).collect()
    x = np.floor(1024 * points.astype(float)).astype(int) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors[:, :8] / np.sqrt(values[:8])
    found = columns(rows, 300, 8)
    signs = np.sign((found * expected).sum(0))
    assert len(rows) == 2400 and np.abs(found * signs - expected).max() < 1e-9
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert all((r.n, r.deviation) == (300, exact[r.vec_id]) for r in rows)
    assert all(abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("points", [np.zeros((0, 4)), np.ones((1, 4)), np.ones((20, 4))])
def test_vectors_without_variance_give_no_rows(spark, points):
    assert whiten(table(spark, points)).count() == 0


def test_fewer_components_than_asked_for(spark):
    rows = whiten(table(spark, np.outer(np.arange(30), [1, 2, 3]))).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 30 and abs(rows[0].explained - 1) < 1e-12


def test_deviation_beyond_a_long_is_exact_or_null():
    x, n = np.array([[5, 7], [4, 7]]), 1 << 31
    assert exact_deviation(x, n, np.array([4 * n, 6 * n], object)) == [None, n * n]
