"""Whitening against a dense eigen decomposition, on made-up vectors with ties, gaps and odd rows."""

import numpy as np
import pytest

from tripline.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, id string, steps string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(n, v, "x", "x", "x") for n, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("values", [[2.0], [3, 3, 1, 0, 0], [3, 3 - 1e-11, 3 - 2e-11, 1, 1], [1.0] * 12, list(range(1, 31))])
def test_eigenpairs(values):
    r = np.random.default_rng(len(values))
    turn = np.linalg.qr(r.standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.5, 1.5, 2.5):
        assert whitening.eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, sorted((v for v in values if v > 0), reverse=True)[:4], atol=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-12


def test_whitened_vectors(spark):
    r = np.random.default_rng(2)
    good = (r.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5]
    rows = [*map(np.ndarray.tolist, good), *odd, *[good[0].tolist()] * 200]  # one vector is two fifths of all rows
    found = whitening.whiten(frame(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(good.astype(float) * 256)
    distinct = np.unique(steps, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (steps - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert len(got) == 500 and (found["n"] == len(distinct)).all()
    assert np.allclose(np.abs(got[:300]), np.abs(want), atol=1e-9) and np.allclose(got[300:], got[0])
    assert np.allclose(found["explained"].to_numpy()[:4], values[::-1][:4] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    exact = ((len(distinct) * steps - distinct.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert found["deviation"].to_numpy()[: 4 * 300 : 4].tolist() == exact.tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_entries_too_large_for_the_deviation(spark):
    found = whitening.whiten(frame(spark, [[1e12, 0.0], [0.0, 1e12], [1e12, 3e12]])).collect()
    assert len(found) == 6 and all(r["deviation"] is None for r in found)
