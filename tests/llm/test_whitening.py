"""Whitening against plain numpy on small made-up vectors."""

import numpy as np
import pytest

from rentlens.llm.spectrum import count_above, leading_eigenvectors
from rentlens.llm.whitening import whiten


@pytest.mark.parametrize("values", [[9, 4, 1], [5, 5, 5, 2], [7, 7 - 1e-9, 3, 0, 0], [1e6, 1e-3, 1e-4], [0, 0], [3]])
def test_spectrum(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 16)
    expected = [v for v in sorted(values, reverse=True) if v > 0]
    assert np.allclose(found, expected, rtol=1e-6, atol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-8 * max(1, *values))


def test_counts_of_indefinite_matrices():
    rng = np.random.default_rng(5)
    for size in range(1, 12):
        matrix = rng.integers(-3, 4, (size, size)).astype(float)
        matrix = np.triu(matrix, 1) + np.triu(matrix, 1).T
        assert count_above(matrix, 0.1) == (np.linalg.eigvalsh(matrix) >= 0.1).sum()


def test_whiten(spark):
    rng = np.random.default_rng(7)
    good = [(i, [float(v) for v in rng.normal(size=5) * [3, 1, 1, 0.5, 0]], "x") for i in range(60)]
    odd = [(60, None, "x"), (61, [1.0, None, 1.0, 1.0, 1.0], "x"), (62, [float("nan")] * 5, "x"),
           (63, [float("inf")] * 5, "x"), (64, [1.0], "x"), (65, [], "x"), (None, good[0][1], "x"), (0, good[0][1], "x")]
    rows = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, whitened string")
    got = whiten(rows, components=3).toPandas()
    x = np.floor(np.array([v for _, v, _ in good]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 62 * 3 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component in (1, 2, 3):
        mine = got[got.component == component].dropna(subset=["vec_id"]).drop_duplicates("vec_id").sort_values("vec_id")
        expected = (x - sums / n) @ vectors[:, -component] / values[-component] ** 0.5
        assert np.allclose(np.abs(mine.whitened), np.abs(expected), atol=1e-7)
        assert np.allclose(mine.explained, values[-component] / values.sum())
        assert [int(d) for d in mine.deviation] == [int(((n * v - sums) ** 2).sum()) for v in x]


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0])], schema)).count() == 2
