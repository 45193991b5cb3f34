"""Whitened embeddings against a dense eigendecomposition, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm.whitening import inertia, leading_components, whitened


def plain(vectors, most=16):
    """Fit list, sums, eigenvalues and vectors as the definition states them."""
    grid = [tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for v in vectors]
    fit = sorted(set(grid))
    n, sums = len(fit), [sum(x) for x in zip(*fit, strict=True)]
    centred = np.array([[v - s / n for v, s in zip(x, sums, strict=True)] for x in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return grid, n, sums, values[::-1][:most], axes[:, ::-1][:, :most], values.sum()


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(2, 0.1, 20)).astype(np.float32).tolist()
    vectors += vectors[:50] + [vectors[0]] * 300
    grid, n, sums, values, axes, trace = plain(vectors)
    rows = whitened(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    assert len(rows) == len(vectors) * 16
    got = np.zeros((len(vectors), 16))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / trace, rel=1e-9)
    want = (np.array(grid) - np.array(sums) / n) @ axes / np.sqrt(values)
    signs = np.sign((got * want).sum(0))
    assert np.abs(got - want * signs).max() < 1e-7


def test_inertia_and_components_of_hard_spectra():
    rng = np.random.default_rng(2)
    base = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    for values in ([9.0] * 3 + [4.0, 4.0 + 1e-9] + [1.0] * 10 + [0.0] * 9, [10.0**-k for k in range(24)], [0.0] * 24, np.linspace(5, 1, 24)):
        matrix = (base * np.array(values)) @ base.T
        matrix = (matrix + matrix.T) / 2
        assert inertia(matrix - 0.5 * np.eye(24)) == sum(v > 0.5 for v in values)
        found, vectors = leading_components(matrix, 8)
        want = sorted((v for v in values if v > 1e-11), reverse=True)[:8]
        assert np.allclose(found, want, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)
    assert inertia(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 0.0], [1.0, 2.0, 3.0]]
    good = [[0.0, 1.0], [1.0, 0.0], [1.0, 0.0], [2.0, 2.5], [-1e300, 0.5]]
    rows = [(i, v) for i, v in enumerate(odd + good)] + [(None, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"x": F.lit("x"), "row": F.lit(1), "component": F.lit("old")})
    found = whitened(docs)
    assert found.columns == ["vec_id", "x", "row", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = found.collect()
    assert {r.vec_id for r in got} == {6, 7, 8, 9, 10, None}
    assert all(r.x == "x" and r.n == 5 and math.isfinite(r.whitened) for r in got)
    assert whitened(docs.limit(0)).collect() == []
    assert whitened(docs.where("vec_id in (7, 8)")).collect() == []
