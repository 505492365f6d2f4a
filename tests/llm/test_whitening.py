"""Whitening against a dense eigensolver, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shelfspark.llm.whitening import leading_eigenpairs, whiten


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [1.0] * 6, [5.0, 5.0, 1.0, 0.0, 0.0], [1.0, 1e-3, 1e-6, 1e-9], np.linspace(9, 1, 50), [0.0, 0.0], [2.0]])
def test_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    a = (turn * values) @ turn.T
    got, vectors = leading_eigenpairs((a + a.T) / 2, 32)
    assert np.allclose(got, [v for v in values if v][:32], rtol=1e-6, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-13)
    assert np.allclose(a @ vectors.T, vectors.T * got, atol=1e-13 * max(values))


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (300, 6)) * [1, 2, 3, 4, 5, 0] + 1_000_000
    x[:, 1] += x[:, 0]
    rows = [(i, v.tolist(), "y") for i, v in enumerate(x)] + [(None, x[0].tolist(), "y"), (7, x[7].tolist(), "y")]
    odd = [(900, None, "y"), (901, [], "y"), (902, [1, None, 3, 4, 5, 6], "y"), (903, [1, 2], "y")]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, x array<long>, component string"), 8).collect()
    x = np.array([v for _, v, _ in rows], object)
    n, sums = len(x), x.sum(axis=0)
    away = (n * x - sums) / n
    values, axes = np.linalg.eigh(away.astype(float).T @ away.astype(float) / n)
    values, axes = values[:0:-1], axes[:, :0:-1]
    want = away.astype(float) @ axes / np.sqrt(values)
    # One dimension never varies, so there are five components.
    assert len(got) == 5 * n and {g.component for g in got} == {1, 2, 3, 4, 5}
    for k in range(5):
        own = [g for g in got if g.component == k + 1]
        assert sorted(int(g.deviation) for g in own) == sorted(((n * x - sums) ** 2).sum(axis=1))
        assert np.allclose(sorted(abs(g.whitened) for g in own), sorted(abs(want[:, k])), atol=1e-9)
        assert {g.n for g in own} == {n} and own[0].explained == pytest.approx(values[k] / values.sum())
    assert len({g.identity_error for g in got}) == 1 and got[0].identity_error < 1e-12


def test_very_large_entries_stay_exact(spark):
    x = [[2**45, 1], [2**45 + 3, 2], [2**45 - 1, 2**44]]
    got = whiten(spark.createDataFrame(list(enumerate(x)), "vec_id long, x array<long>"), 1).orderBy("vec_id").collect()
    sums = [sum(v) for v in zip(*x)]
    assert [int(g.deviation) for g in got] == [sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_nothing_to_whiten(spark):
    schema = "vec_id long, x array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], schema)).count() == 0
