"""Whitening against an eigenvalue decomposition of the whole covariance matrix."""

import numpy as np
import pytest

from caudal.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def plain(vectors, count):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    centred = x - x.mean(0)
    values, turns = np.linalg.eigh(centred.T @ centred / len(x))
    return x.astype(int), centred, values[::-1][:count], turns[:, ::-1][:, :count], values.sum()


@pytest.mark.parametrize("block", [1, 8])
def test_equals_decomposition(spark, block):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((900, 12)) * np.linspace(0.3, 9, 12)) @ rng.standard_normal((12, 12))
    odd = [(-1, None), (-2, []), (-3, [1.0] * 11), (-4, [None] + [1.0] * 11), (-5, [float("nan")] * 12), (-6, [float("-inf")] * 12), (-7, [3e38] * 12)]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*enumerate(vectors.tolist()), *odd]], SCHEMA).repartition(6)
    rows = whitening.whiten(df, count=5, block=block).collect()
    x, centred, values, turns, trace = plain(vectors, 5)
    away = len(x) * x - x.sum(0)
    assert len(rows) == 5 * len(x)
    got = np.zeros((len(x), 5))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(x) and r.deviation == int((away[r.vec_id] ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / trace) < 1e-12 and r.identity_error < 1e-9
    want = centred @ turns / np.sqrt(values)
    want *= np.sign((want * got).sum(0))
    assert np.abs(got - want).max() < 1e-9


def test_equal_eigenvalues_and_missing_dimensions(spark):
    # Four directions of equal variance, two smaller ones, and one dimension that repeats another.
    points = np.vstack([s * 8 * np.eye(6)[i] * (1 if i < 4 else 0.5) for i in range(6) for s in (1, -1)])
    points = np.column_stack([points, points[:, 0]])
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(points.tolist())], SCHEMA)
    for block in (1, 4):
        rows = whitening.whiten(df, count=32, block=block).collect()
        assert len(rows) == 12 * 6 and max(r.identity_error for r in rows) < 1e-9
        shares = [r.explained for r in sorted(rows, key=lambda r: r.component)][::12]
        assert np.allclose(shares, np.array([2, 1, 1, 1, 0.25, 0.25]) / 5.5)


def test_small_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x"), (None, [3.0, 2.0], "x")], SCHEMA)
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 6)) for r in whitening.whiten(df).collect()) == [
        ("1", 1, 0.707107), ("1", 1, 0.707107), ("None", 1, 1.414214)]
    assert whitening.whiten(df.where("vec_id = 1")).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0
