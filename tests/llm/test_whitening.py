"""Whitening against a covariance and its eigenvectors computed in one place."""

from __future__ import annotations

import numpy as np
import pytest

from tumbleweed.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_eigenvectors_of_the_whole_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()

    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = apart / len(x) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 300 * 8
    lengths = (apart**2).sum(axis=1)
    assert all(r.n == 300 and r.deviation == lengths[r.vec_id] and r.identity_error < 1e-9 for r in got)
    for r in got:
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_directions_without_variance_are_left_out(spark):
    rows = [(n, [float(n % 4), 1.0, -float(n % 4)], "") for n in range(8)] + [(9, [1.0, 2.0], ""), (9, [1.0, 2.0], "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id, r.component) for r in got} == {(n, 1) for n in range(8)}
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3, 1, 0, 0], [2, 2, 2], [1, 0, 0], [4, 3, 2, 1], [1e9, 1, 1e-6]])
def test_equal_and_far_apart_eigenvalues(values):
    rng = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, directions = whitening.leading_components(matrix, len(values))
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-12 * max(values))
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12 * max(values)
