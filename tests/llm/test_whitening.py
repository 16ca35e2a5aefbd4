"""Whitened components against a direct eigendecomposition, and odd vectors."""

import numpy as np
import pytest

from cadenza.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "id long, v array<float>, x string, squares int"


def _whitened(spark, scratch, vectors, components=4):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    found, fit = whiten(spark.createDataFrame(rows, SCHEMA), scratch, "id", "v", components)
    return sorted(found.collect()), fit


def test_equals_direct_eigendecomposition(spark, scratch):
    random = np.random.default_rng(3)
    vectors = np.round(random.standard_normal((300, 24)) * np.linspace(2, 0.5, 24), 2).astype("float32")
    rows, fit = _whitened(spark, scratch, [*vectors, vectors[0], vectors[0]])
    x = np.floor(256 * vectors.astype(float)).astype(int)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([row.whitened for row in rows])
    assert len(rows) == 302 and fit.count == 300 and fit.identity_error < 1e-12
    assert np.allclose(found[:300] * np.sign((found[:300] * expected).sum(0)), expected, atol=1e-9)
    assert np.array_equal(found[300], found[0])
    assert [int(row.deviation) for row in rows[:300]] == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.isclose(fit.total_variance, values.sum())


@pytest.mark.parametrize("tail", [np.full(60, 1.0), np.linspace(4.9, 0.1, 60), np.zeros(60)])
def test_eigenvectors_beside_flat_near_and_empty_spectra(tail):
    values = np.r_[9.0, 7.0, 7.0, 5.0, tail]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((64, 64)))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenvectors(lambda columns: matrix @ columns, 64, 4)
    assert np.allclose(found, values[:4], atol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_odd_vectors(spark, scratch):
    vectors = [None, [], [1, None], [float("nan"), 0], [float("inf"), 0], [1.5], [0, 2], [0, 2]]
    rows, fit = _whitened(spark, scratch, vectors)
    assert [row.id for row in rows] == [1, 5, 6, 7] and fit.count == 3
    assert all(len(row.whitened) == 2 for row in rows)


@pytest.mark.parametrize(("vectors", "rows"), [([], 0), ([None], 0), ([[1, 2]] * 3, 3), ([[]], 1)])
def test_vectors_without_variance_have_no_components(spark, scratch, vectors, rows):
    found, fit = _whitened(spark, scratch, vectors)
    assert [row.whitened for row in found] == [[]] * rows and fit.identity_error == 0
