import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm.spectrum import count_above, leading_eigenpairs
from courtline.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>"


def matrices():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    yield np.cov(rng.standard_normal((64, 900)) * np.linspace(1, 3, 64)[:, None])
    yield turn @ np.diag([7, 7, 7 * (1 + 1e-13), 6, *[1.0] * 26]) @ turn.T
    yield np.diag([5.0, 5, 5, 3, 3, 0, 0])
    yield np.ones((6, 6))
    yield np.cov(rng.standard_normal((40, 3)))
    yield np.zeros((4, 4))
    yield np.array([[2.5]])


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenpairs_agree_with_numpy(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    known = np.linalg.eigvalsh(matrix)[::-1]
    top = max(known[0], 1e-300)
    assert len(values) == min(8, int((known > 1e-11 * top).sum()))
    assert np.allclose(values, known[:len(values)], rtol=0, atol=1e-12 * top)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * top)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_counts_of_indefinite_matrices():
    rng = np.random.default_rng(6)
    for _ in range(50):
        a = rng.integers(-2, 3, (9, 9)).astype(float)
        a = a + a.T
        for shift in (-1.3, 0.01, 2.7):
            assert count_above(a, shift) == int((np.linalg.eigvalsh(a) > shift).sum())


def check(vectors, result):
    """Compare with the dense computation; returns the number of components."""
    kept = [r for r in vectors.collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    kept = [r for r in kept if len(r.embedding) == 5]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in kept], dtype=object)
    n, total = len(x), x.sum(axis=0)
    far = sorted(int(f) for f in ((n * x - total) ** 2).sum(axis=1))
    spread = np.cov(x.astype(float).T, bias=True)
    known = np.linalg.eigvalsh(spread)[::-1]
    rows = result.collect()
    numbers = sorted({r.component for r in rows})
    assert sorted(str(r.vec_id) for r in rows if r.component == 1) == sorted(str(r.vec_id) for r in kept)
    assert sorted(int(r.deviation) for r in rows if r.component == 1) == far
    for k in numbers:
        own = np.array([r.whitened for r in rows if r.component == k])
        assert abs(own.mean()) < 1e-9 and abs(own.var() - 1) < 1e-9
        assert all(r.explained == pytest.approx(known[k - 1] / np.trace(spread)) for r in rows if r.component == k)
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    return numbers


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(c) for c in rng.standard_normal(5) * [1, 2, 3, 1, 0]]) for i in range(200)]
    rows += [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0]), (203, [math.nan] * 5), (204, [math.inf, *[0.0] * 4]),
             (205, [1.0, 2.0]), (3, rows[3][1]), (3, rows[3][1]), (None, [0.5, 0.5, 0.5, 0.5, 0.0])]
    vectors = spark.createDataFrame(rows, VECTORS)
    assert check(vectors, whiten(vectors.withColumn("x", F.lit(1)).withColumn("whitened", F.lit("a")))) == [1, 2, 3, 4]
    assert check(vectors, whiten(vectors, components=2)) == [1, 2]


def test_huge_entries_stay_exact(spark):
    vectors = spark.createDataFrame([(i, [1e6 * i, -3e5 * i * i, 1.0, 0.0, float(i % 3)]) for i in range(7)], VECTORS)
    check(vectors, whiten(vectors))


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [0.5]), (2, [0.5])]):
        result = whiten(spark.createDataFrame(rows, VECTORS))
        assert result.count() == 0 and result.columns[:2] == ["vec_id", "component"]
