"""Whitening against a dense eigendecomposition of vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from docsift.llm.whitening import fit_whitening, leading_eigenpairs, whiten

SCHEMA = "whitened string, vec_id long, embedding array<double>, x int"


def _table(spark, vectors):
    return spark.createDataFrame([("w", i, v, 1) for i, v in vectors], SCHEMA).repartition(3)


def test_components_match_a_dense_decomposition(spark):
    made = np.random.default_rng(5)
    good = (made.standard_normal((400, 24)) * np.linspace(3, 1, 24) + 1e6).tolist()
    odd = [None, [], [None] * 24, [float("nan")] * 24, [1.0] * 23 + [float("inf")], [1.0, 2.0]]
    rows = _table(spark, [*enumerate(good), *enumerate([good[0]] * 300), *((-i, v) for i, v in enumerate(odd))])
    model = fit_whitening(rows, components=16)
    x = np.array(good)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 400 and model.identity_error < 1e-9
    assert np.allclose(model.values, values[::-1][:16], rtol=1e-9)
    assert np.allclose(np.abs((model.vectors * vectors[:, ::-1][:, :16]).sum(axis=0)), 1)
    got = whiten(rows, model).collect()
    assert len(got) == 700
    want = (x - x.mean(axis=0)) @ model.vectors / np.sqrt(model.values)
    assert np.allclose(np.array([r.whitened for r in got]), want[[r.vec_id if r.x != good[0] else 0 for r in got]],
                       atol=1e-6)


@pytest.mark.parametrize("vectors, components", [([], None), ([None], None), ([[1.0, 2.0]] * 3, 0),
                                                 ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_few_vectors(spark, vectors, components):
    rows = _table(spark, list(enumerate(vectors)))
    model = fit_whitening(rows)
    assert (None if model is None else len(model.values)) == components
    if model is not None:
        assert [len(r.whitened) for r in whiten(rows, model).collect()] == [components] * len(vectors)


@pytest.mark.parametrize("size, ratio", [(5, 0.5), (64, 0.999), (250, 0.995), (120, 1.0)])
def test_eigenpairs_of_a_known_matrix(size, ratio):
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    want = 50 * ratio ** np.arange(size)
    matrix = (basis * want) @ basis.T
    values, vectors = leading_eigenpairs(lambda columns: matrix @ columns, size, 16)
    assert np.allclose(values, want[:16], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
