"""Whitening against a dense eigenvalue solver, on small vectors made up for the tests."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest

from textmood.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, key string, x string, w double"


def spread(rng, rows: int, size: int) -> np.ndarray:
    return rng.normal(size=(rows, size)) * np.linspace(3, 1, size) @ np.linalg.qr(rng.normal(size=(size, size)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(200, 24)),
        np.random.default_rng(2).normal(size=(200, 24)) * np.logspace(0, -8, 24),
        np.vstack([np.eye(12)] * 3),
        np.linalg.qr(np.random.default_rng(3).normal(size=(60, 16)))[0] * np.r_[np.ones(4), np.full(12, 0.5)],
        np.random.default_rng(4).normal(size=(5, 20)),
        np.random.default_rng(5).normal(size=(9, 1)),
    ],
    ids=["random", "graded", "identity", "equal values", "few rows", "one column"],
)
def test_singular_values_and_vectors_equal_a_dense_solver(matrix):
    triangle = np.zeros((matrix.shape[1],) * 2)
    reduced = np.linalg.qr(matrix, mode="r")
    triangle[: len(reduced)] = reduced
    diagonal, upper, right = whitening.bidiagonal(triangle)
    values = whitening.squared_singular_values(diagonal, upper)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values[: len(want)], want, rtol=1e-12)
    top = values[: min(4, len(want))]
    vectors = right @ whitening.right_vectors(diagonal, upper, top)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * top, atol=1e-12 * top[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(top)), atol=1e-12)


def test_whitened_rows_equal_a_dense_solver(spark):
    rng = np.random.default_rng(9)
    vectors = spread(rng, 150, 6).astype("float32").tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [nan] * 6, [1.0, inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "a", "b", 1.0) for i, v in enumerate(vectors + vectors[:40] + odd)]
    rows += [rows[3], (None, vectors[0], None, None, None)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    whole = {i: [floor(256 * c) for c in v] for i, v, *_ in rows if v in vectors}
    distinct = np.array(sorted(set(map(tuple, whole.values()))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct.astype(float) - distinct.astype(float).mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * (len(vectors) + 40 + 2)
    for row in found:
        x, axis, value = np.array(whole[row.vec_id], object), axes[:, -row.component], values[-row.component]
        assert row.n == n and row.deviation == int(((n * x - sums) ** 2).sum())
        assert abs(row.whitened) == pytest.approx(abs(float((x - sums / n).astype(float) @ axis) / value**0.5), abs=1e-9)
        assert row.explained == pytest.approx(value / values.sum())
        assert row.identity_error < 1e-10


def test_large_numbers_stay_exact(spark):
    vectors = [[float(1 << 20), 0.0], [0.0, 3.0], [-5.0, float(1 << 19)]]
    found = whitening.whiten_embeddings(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    whole = np.array([[int(256 * c) for c in v] for v in vectors], object)
    want = [int(d) for d in ((3 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)]
    assert {(row.vec_id, row.deviation) for row in found} == set(enumerate(want))


def test_tables_without_spread_have_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5])] * 3, [(1, None), (2, [])]):
        assert whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
