"""Whitening against exact fractions and numpy's own solver, with odd vectors among the rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from pitwall.llm.whitening import eigenvectors, exact_products, fit_whitening, whiten


def _rows():
    """Made-up vectors far from zero, one repeated often, and some that cannot be used."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) + 500
    vectors = [*base.tolist(), *[base[0].tolist()] * 200]
    vectors += [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1e30] * 6, [-0.0] * 6]
    return [(i if i != 5 else None, v, "x", 1) for i, v in enumerate(vectors)]


def test_whitened_vectors_match_exact_moments(spark):
    rows = spark.createDataFrame(_rows(), "vec_id long, embedding array<double>, vector string, id int").repartition(4)
    model = fit_whitening(rows, scale=256)
    got = {r.vec_id: r for r in whiten(rows, model).collect()}
    grids = {i: [math.floor(256 * c) for c in v] for i, v, *_ in _rows() if v and len(v) == 6 and all(c is not None and abs(c) < 1e20 for c in v)}
    assert set(got) == set(grids)
    fit = sorted(set(map(tuple, grids.values())))
    sums = [sum(c) for c in zip(*fit)]
    assert (model.n, model.sums) == (len(fit), sums)
    centred = [[Fraction(c) - Fraction(s, len(fit)) for c, s in zip(v, sums)] for v in fit]
    covariance = np.array([[float(sum(v[i] * v[j] for v in centred) / len(fit)) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :4]).sum(axis=0)), 1)
    assert model.identity_error < 1e-9
    for i, v in grids.items():
        assert got[i].deviation == sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums))
        away = np.array([float(Fraction(c) - Fraction(s, len(fit))) for c, s in zip(v, sums)])
        assert np.allclose(got[i].whitened, away @ model.components / np.sqrt(model.variances), atol=1e-9)


@pytest.mark.parametrize("gap", [0, 1e-14, 1e-9, 1e-5])
def test_eigenvectors_of_close_eigenvalues(gap):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(20, 20)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(20) - basis.T @ basis) / 2  # orthogonal to the last digit
    wanted = np.array([9, 5, 5 + gap, 5 + 2 * gap, *range(-16, 0)], dtype=np.longdouble)
    values, vectors = eigenvectors(basis * wanted @ basis.T)
    assert np.abs(values - np.sort(wanted)[::-1]).max() < 1e-17 * 200
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-17 * 50
    assert np.abs(basis * wanted @ basis.T @ vectors - vectors * values).max() < 1e-17 * 500
    if gap >= 1e-14:
        overlap = np.abs(vectors.T @ basis[:, np.argsort(-wanted)])
        assert np.abs(overlap - np.eye(20)).max() < 1e-17 / gap * 100 + 1e-16


def test_products_of_large_numbers_are_exact():
    rows = np.array([[2**39, -3], [2**39 - 1, 2**30]], dtype=np.int64)
    assert exact_products(rows)[0, 0] == 2**78 + (2**39 - 1) ** 2
    small = np.full((1000, 2), 2**25 + 1, dtype=np.int64)
    assert exact_products(small)[0, 1] == 1000 * (2**25 + 1) ** 2


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 3.0]]])
def test_too_few_vectors(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    model = fit_whitening(rows)
    got = whiten(rows, model).orderBy("vec_id").collect()
    varied = len(vectors) > 1 and vectors[0] is not None
    assert len(got) == len([v for v in vectors if v])
    if varied:
        assert [r.whitened[1] for r in got] == [None, None] and sorted(r.whitened[0] for r in got) == pytest.approx([-1, 1])
    elif got:
        assert got[0].whitened == [None, None] and got[0].deviation == 0 and model.explained == []
