import math

import numpy as np
import pytest
from conftest import ODD, SMALL

from carelens.llm import queries
from carelens.llm.whitening import fit_whitening, inertia_above, squared_distances, top_eigenpairs, tridiagonal


def usable(vector):
    return vector is not None and len(vector) and all(c is not None and math.isfinite(c) for c in vector)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_equals_a_direct_decomposition(spark, folder):
    rows = [(i, [math.floor(256 * c) for c in v]) for i, v in
            spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect() if usable(v)]
    fit = np.array(sorted({tuple(x) for _, x in rows}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    found = queries.whitened_vectors(spark, folder).collect()
    assert len(found) == 4 * len(rows)
    x_of, sign = dict(rows), {}
    for r in found:
        x, e, v = np.array(x_of[r.vec_id]), values[-r.component], columns[:, -r.component]
        want = (x - sums / n) @ v / math.sqrt(e)
        if abs(want) > 0.1:
            assert sign.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-9
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert abs(r.explained / (e / values.sum()) - 1) < 1e-12 and 0 <= r.identity_error < 1e-10


@pytest.mark.parametrize("dims, wanted", [(1, 4), (2, 4), (7, 3), (40, 40), (120, 5)])
def test_eigenpairs(dims, wanted):
    draw = np.random.default_rng(dims)
    flat = draw.standard_normal((3 * dims + 2, dims)) * np.exp(-np.arange(dims) / 6)
    matrix = np.cov(flat.T).reshape(dims, dims)
    values, vectors = top_eigenpairs(matrix, wanted)
    want = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * want[0])
    assert all(inertia_above(tridiagonal(matrix), s) == (np.linalg.eigvalsh(matrix) > s).sum() for s in draw.random(9))


def test_equal_and_missing_eigenvalues():
    values, vectors = top_eigenpairs(np.diag([5.0, 5, 5, 1, 1, 0, 0]), 6)
    assert np.allclose(values, [5, 5, 5, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(5))
    assert len(top_eigenpairs(np.eye(64), 4)[0]) == 4 and len(top_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0, 1.0]), (4, [0.0, -1.0]), (None, [2.0, 2.0]), (6, None), (7, []),
            (8, [nan, 1.0]), (9, [float("inf"), 1.0]), (10, [None, 1.0]), (11, [1.0, 2.0, 3.0]), (12, [1e300, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, whitened string")
    fitted = fit_whitening(frame)
    assert fitted.n == 4 and len(fitted.values) == 2
    found = fitted.project(frame).collect()
    assert sorted(((r.id or 0, r.component) for r in found)) == [(k, c) for k in (0, 1, 2, 3, 4) for c in (1, 2)]
    for odd in (frame.limit(0), frame.where("vec_id < 3"), frame.where("vec_id = 6")):
        assert fit_whitening(odd).project(odd).count() == 0


def test_distances_beyond_64_bits():
    x, sums = np.array([[1 << 39, -5]]), np.array([1 << 50, 7])
    assert int(squared_distances(x, 1000, sums)[0].as_py()) == (1000 * (1 << 39) - (1 << 50)) ** 2 + 5007 ** 2
