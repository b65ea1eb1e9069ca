"""Whitening and its eigenvectors, compared with a full decomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from sprintlake.llm.eigenvectors import leading_eigenvectors
from sprintlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<long>"


def made_up_vectors(n, dimensions, far=10**5):
    rng = np.random.default_rng(n)
    return np.floor(rng.normal(size=(n, dimensions)) * np.linspace(900, 100, dimensions) @ np.linalg.qr(rng.normal(size=(dimensions,) * 2))[0]).astype(int) + far


def test_same_as_a_full_decomposition(spark):
    x = made_up_vectors(400, 12)
    odd = [(1000, None), (1001, []), (1002, [1, None] + [0] * 10), (1003, [5, 5])]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + odd, SCHEMA).repartition(3)
    found = whiten(rows, 4).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors[:, :4] / np.sqrt(values[:4])
    whitened = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-11
    assert np.allclose(found["explained"][:4], values[:4] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12 and set(found["n"]) == {400}
    exact = ((400 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].tolist() == np.repeat(exact, 4).tolist()


def test_repeated_rows_little_variance_and_large_numbers(spark):
    flat = [(1, [7, 7, 3]), (1, [7, 7, 3]), (None, [7, 9, 3]), (4, [7, 9, 3])]
    found = whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, r.deviation, round(abs(r.whitened), 12), round(r.explained, 12)) for r in found) == [
        (0, 1, 16, 1.0, 1.0), (1, 1, 16, 1.0, 1.0), (1, 1, 16, 1.0, 1.0), (4, 1, 16, 1.0, 1.0),
    ]
    large = [(1, [2 * 10**9]), (2, [0]), (3, [4 * 10**9])]
    assert {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(large, SCHEMA)).collect()} == {1: 0, 2: None, 3: None}


def test_no_variance_and_no_rows(spark):
    assert whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], SCHEMA)).collect() == []


@pytest.mark.parametrize("spectrum", [1 / np.arange(1, 151.0) ** 2, np.r_[np.ones(5), np.zeros(45)], np.linspace(2, 1, 120), np.ones(3)])
def test_eigenvectors_reach_double_precision(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = leading_eigenvectors(lambda block: matrix @ block, len(spectrum), 6)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.allclose(values, np.sort(spectrum)[::-1][:6], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
