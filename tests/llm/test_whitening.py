"""Whitened vectors against NumPy's eigenvectors and exact sums of Python integers."""

import math

import numpy as np
import pytest

from aulametrics.llm.whitening import directions, largest_roots, scatter, symmetric_sums, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], SCHEMA)


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 10)) * np.linspace(0.1, 1, 10)).astype("f4").tolist()
    vectors.append(vectors[0])
    odd = [None, [None] + [0.5] * 9, [math.nan] * 10, [math.inf] + [0.5] * 9, [0.5] * 3, []]
    found = whiten(table(spark, [*vectors, *odd])).collect()
    whole = np.array([[math.floor(1024 * c) for c in v] for v in vectors], object)
    n, sums = len(whole), whole.sum(axis=0)
    spread = np.cov(whole.astype(float).T, bias=True)
    values, axes = np.linalg.eigh(spread)
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in range(n) for c in range(1, 9)}
    for c in range(1, 9):
        rows = sorted((r for r in found if r.component == c), key=lambda r: r.vec_id)
        expected = (whole - sums / n).astype(float) @ axes[:, -c] / np.sqrt(values[-c])
        own = np.array([r.whitened for r in rows])
        assert np.allclose(own, expected * np.sign(own @ expected), atol=1e-9)
        assert all(r.explained == pytest.approx(values[-c] / np.trace(spread), rel=1e-9) for r in rows)
    assert all(r.deviation == sum((n * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums)) for r in found)
    assert {r.n for r in found} == {n} and {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-12


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == whiten(table(spark, [None])).count() == whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    flat = whiten(table(spark, [[1.0, float(i)] for i in range(5)])).collect()
    assert len(flat) == 5 and flat[0].explained == 1


def test_large_components(spark):
    vectors = [[1e14, 1.0], [-1e14, 2.0], [3e13, 0.5]]
    found = whiten(table(spark, vectors)).collect()
    assert len(found) == 6 and all(r.deviation is None for r in found) and found[0].identity_error < 1e-4
    whole = np.array([[2.0 ** 40, 3.0], [5.0, -(2.0 ** 35)]])
    assert scatter(whole).tolist() == [[2 ** 80 + 25, 3 * 2 ** 40 - 5 * 2 ** 35], [3 * 2 ** 40 - 5 * 2 ** 35, 9 + 2 ** 70]]


def test_repeated_roots(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-9, 9, (3, 3)).astype(object)
    matrix = np.zeros((7, 7), object)
    matrix[:3, :3] = matrix[3:6, 3:6] = half.T @ half  # each root twice, and one 0
    sums = symmetric_sums(spark, matrix)
    roots = largest_roots(sums, 8)
    assert len(roots) == 6 and roots[::2] == roots[1::2]
    assert np.allclose([float(r) for r in roots[::2]], np.linalg.eigvalsh((half.T @ half).astype(float))[::-1])
    axes = directions(matrix, roots)
    assert np.allclose(axes @ axes.T, np.eye(6)) and np.allclose(matrix.astype(float) @ axes.T, axes.T * [float(r) for r in roots])
