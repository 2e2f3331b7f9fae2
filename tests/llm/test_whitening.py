"""Whitening against numpy's own eigenvectors, and its laws on odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import whitening


def symmetric(values, seed=0):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (turned * np.array(values, dtype=float)) @ turned.T


@pytest.mark.parametrize("values", [
    [9, 4, 1, 0.5], [5, 5, 5, 1, 1, 1e-3], list(range(40, 0, -1)), [3, 3 - 1e-9, 1, 0, 0], [2, 2, 2, 2], [7], [1e-9, 1e-10],
])
def test_leading_components_are_unit_eigenvectors(values):
    matrix = symmetric(values)
    found, vectors = whitening.leading_components(matrix, 32)
    expected = [v for v in values if v > 0][:32]
    assert np.allclose(found, expected, rtol=1e-10, atol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values))


def test_a_matrix_that_is_diagonal_already():
    found, vectors = whitening.leading_components(np.diag([1.0, 3.0, 2.0]), 2)
    assert np.allclose(found, [3, 2]) and np.allclose(np.abs(vectors), [[0, 1, 0], [0, 0, 1]])


def test_whitened_vectors_have_unit_covariance_far_from_zero(spark):
    rng = np.random.default_rng(5)
    points = np.floor(rng.normal(size=(300, 6)) @ symmetric([30, 20, 10, 5, 3, 2]) * 4) + 1e6
    rows = [(i, [int(v) for v in p], "kept") for i, p in enumerate(points)] + [(0, [int(v) for v in points[0]], "kept")]
    table = spark.createDataFrame(rows, "id long, x array<long>, whitened string").repartition(5)
    fitted = whitening.fit_whitening(table, "x", components=4)
    assert fitted.sums == [int(s) for s in points.sum(0) + points[0]]
    result = whitening.whiten(table, fitted, "x", name="w")
    assert result.columns == ["id", "x", "whitened", "w"]
    got = np.array(result.orderBy("id").toPandas()["w"].to_list())
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-9)
    assert whitening.identity_error(result, "w", fitted.count) < 1e-9
    assert fitted.total_variance == pytest.approx(np.cov(np.array([r[1] for r in rows]).T, bias=True).trace())


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "x array<double>")
    fitted = whitening.fit_whitening(table, "x")
    whitened = whitening.whiten(table, fitted, "x")
    assert fitted.count == len(vectors) and [list(r["whitened"]) for r in whitened.collect()] == [[] for _ in vectors]
    assert whitening.identity_error(whitened, "whitened", fitted.count) == 0


def test_unusable_vectors_are_told_apart(spark):
    rows = [(0, [0.0, 0.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [1.0, -2.0])]
    table = spark.createDataFrame(rows, "id long, x array<float>")
    assert [r["id"] for r in table.filter(whitening.finite(F.col("x"))).orderBy("id").collect()] == [0, 5]
