"""Whitened coordinates against numpy's eigenvectors, and the eigenvector search on its own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from axlerate.llm import whitening


def plain_whitening(vectors, components):
    """Coordinates by the whole covariance matrix of the distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    mean = distinct.mean(axis=0)
    values, columns = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / len(distinct))
    values, columns = values[::-1][:components], columns[:, ::-1][:, :components]
    return (vectors - mean) @ columns / np.sqrt(values)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_coordinates(spark, kind):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((400, 12)) * np.arange(10, 130, 10))
    vectors = np.vstack([vectors, np.tile(vectors[:1], (300, 1))]) + 1_000_000  # far from zero, one vector very often
    rows = spark.createDataFrame([(k, [int(x) if kind == "long" else float(x) for x in v]) for k, v in enumerate(vectors)], f"id long, vector array<{kind}>")
    model = whitening.fit(rows, "vector", 5)
    assert model.n == 400 and model.identity_error < 1e-9
    got = rows.select("id", whitening.whitened(F.col("vector"), model).alias("w")).orderBy("id").collect()
    got, want = np.array([r.w for r in got]), plain_whitening(vectors, 5)
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-7


def test_odd_vectors(spark):
    """Vectors without entries, or with missing or infinite ones, have no coordinates; short ones end in zeros."""
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [2.0]), (7, [0.0, 1.0]), (8, [0.0, 1.0])], "id long, v array<float>")
    model = whitening.fit(rows, "v")
    assert model.n == 2 and model.components.shape == (2, 1)
    got = {r.id: r.w for r in rows.select("id", whitening.whitened(F.col("v"), model).alias("w")).collect()}
    assert all(got[k] is None for k in range(1, 6))
    assert abs(got[6][0]) == pytest.approx(1) and got[7] == got[8] == [pytest.approx(-got[6][0])]


@pytest.mark.parametrize("vectors", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_varies(spark, vectors):
    rows = spark.createDataFrame(vectors, "id long, v array<long>")
    model = whitening.fit(rows, "v")
    assert len(model.variances) == 0
    assert all(r.w == [] for r in rows.select(whitening.whitened(F.col("v"), model).alias("w")).collect())


@pytest.mark.parametrize("values", [1 / np.arange(1, 301), np.r_[np.ones(20), np.zeros(80)], np.arange(5.0)])
def test_eigenpairs(values):
    """A slowly falling, a repeated and a small spectrum, to double precision without many products."""
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix, products = (turn * values) @ turn.T, []
    found, vectors = whitening.largest_eigenpairs(lambda v: products.append(1) or matrix @ v, len(values), 8)
    assert np.abs(found - np.sort(values)[::-1][:8]).max() < 1e-12 * max(values)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert len(products) < 60
