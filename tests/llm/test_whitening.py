from __future__ import annotations

import numpy as np

from sluice.llm.whitening import (
    characteristic_polynomial, components, fit_list, fit_whitening, identity_error, largest_roots, scatter, whiten, whole_numbers,
)

_SCHEMA = "vec_id long, embedding array<double>, whitened string"


def plain_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients by the traces of powers (Faddeev and LeVerrier), in whole numbers."""
    exact, size = np.array(matrix, object), len(matrix)
    identity = np.array([[int(i == j) for j in range(size)] for i in range(size)], object)
    found, power = [1], identity
    for k in range(1, size + 1):
        product = exact.dot(power)
        found.append(-int(product.trace()) // k)
        power = product + found[-1] * identity
    return found[::-1]


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(3)
    for rows, size in ((30, 7), (3, 6), (1, 1)):  # with fewer rows than dimensions it has zeros as roots
        x = rng.integers(-10**6, 10**6, (rows, size)).astype(object)
        matrix = x.T.dot(x).tolist()
        assert characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_roots_that_repeat_or_almost_do():
    # (x - 5)^2 (x - 3) x
    assert largest_roots([0, -75, 55, -13, 1], 4, bits=8) == [5 << 8, 5 << 8, 3 << 8]
    big = 10**12  # two roots next to each other
    assert largest_roots([big * (big + 1), -2 * big - 1, 1], 2, bits=4) == [(big + 1) << 4, big << 4]


def test_components_of_equal_variance_are_at_right_angles():
    matrix = [[2, 0, 0], [0, 2, 0], [0, 0, 1]]
    found = components(matrix, [2 << 64, 2 << 64, 1 << 64])
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-15)
    assert np.allclose(found[:2, 2], 0, atol=1e-15) and np.isclose(abs(found[2, 2]), 1)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) + 3
    vectors = whole_numbers(spark.createDataFrame([(k, v.tolist(), "old") for k, v in enumerate(np.r_[x, x[:50]])], _SCHEMA))
    fit = fit_list(vectors)
    model = fit_whitening(spark, fit)
    whole = np.floor(x * 256)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = sorted(whiten(vectors, model).collect(), key=lambda r: r["vec_id"])
    assert np.allclose(np.abs([r["whitened"] for r in rows]), np.abs(np.r_[expected, expected[:50]]), atol=1e-9)
    assert [r["deviation"] for r in rows[:400]] == ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    assert model.n == 400 and identity_error(fit, model) < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_sums_of_large_entries_are_exact(spark):
    x = [[2**40 + 3, -(2**35)], [-(2**50), 7], [12345678901, 2**20]]
    found = scatter(spark.createDataFrame([(v,) for v in x], "x array<long>"))
    assert found.sums == [sum(column) for column in zip(*x)]
    assert found.matrix[0][1] == 3 * sum(a * b for a, b in x) - found.sums[0] * found.sums[1]


def test_unusable_short_and_repeated_vectors(spark):
    rows = [(0, None), (1, [1.0, None]), (2, [float("nan"), 0.0]), (3, [float("inf"), 0.0]), (4, [1.0, 2.0]), (5, [1.0]), (5, [1.0]), (None, [3.0, -0.0])]
    vectors = whole_numbers(spark.createDataFrame([(*r, None) for r in rows], _SCHEMA))
    fit = fit_list(vectors)
    model = fit_whitening(spark, fit)
    found = whiten(vectors, model).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"]) for r in found) == [(False, 4), (False, 5), (False, 5), (True, None)]
    assert model.n == 3 and len(model.variances) == 2 and identity_error(fit, model) < 1e-12


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5], None)] * 3):
        vectors = whole_numbers(spark.createDataFrame(rows, _SCHEMA))
        fit = fit_list(vectors)
        model = fit_whitening(spark, fit)
        assert (model.variances, identity_error(fit, model)) == ([], None)
        assert [r["whitened"] for r in whiten(vectors, model).collect()] == [[]] * len(rows)
