"""Eigenvectors against numpy, and whitening against the same steps on one machine."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x string, component string"


def test_leading_components_match_numpy():
    rng = np.random.default_rng(4)
    cases = [np.diag([3.0, 3.0, 3.0, 1.0, 0.5]), np.zeros((6, 6)), np.eye(1) * 7, np.ones((9, 9)), np.diag([5.0, 5.0 + 1e-13, 1.0])]
    cases += [(lambda b: b @ b.T)(rng.standard_normal((n, n + 3))) for n in (2, 5, 40, 90)]
    # Two equal blocks: every eigenvalue occurs twice.
    half = (lambda b: b @ b.T)(rng.standard_normal((12, 12)))
    cases.append(np.kron(np.eye(2), half))
    for a in cases:
        values, vectors = whitening.leading_components(a, 4)
        k, size = min(4, len(a)), max(np.abs(a).max(), 1e-300)
        assert values == pytest.approx(np.linalg.eigvalsh(a)[::-1][:k], abs=1e-13 * size * len(a))
        assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-12
        assert np.abs(a @ vectors.T - vectors.T * values).max() <= 1e-13 * size * len(a)


def test_whitening_matches_one_machine(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    rows = [[float(v) for v in r] for r in good] + [[float(v) for v in good[0]]] * 200
    odd = [None, [], [1.0, None] + [0.0] * 4, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, r, "x", "y") for i, r in enumerate(rows + odd)] + [(None, rows[1], "x", "y")], VECTORS)
    got = whitening.whiten(frame).collect()
    assert len(got) == 4 * (len(rows) + 1) and {r["vec_id"] for r in got} == {*range(len(rows)), None}
    x = np.floor(256 * np.array(rows)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    for r in got:
        own, k = x[1 if r["vec_id"] is None else r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == ((n * own - sums) ** 2).sum() and r["identity_error"] < 1e-9
        assert abs(r["whitened"]) == pytest.approx(abs((own - sums / n) @ vectors[:, k]) / math.sqrt(values[k]), abs=1e-8)
        assert r["explained"] == pytest.approx(values[k] / values.sum())


def test_vectors_without_spread_have_no_components(spark):
    def whiten(rows):
        return whitening.whiten(spark.createDataFrame([(i, r, "", "") for i, r in enumerate(rows)], VECTORS)).collect()

    assert whiten([]) == whiten([None]) == whiten([[1.0, 2.0]] * 3) == []
    line = whiten([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])
    assert [r["component"] for r in line] == [1, 1, 1] and sum(r["whitened"] ** 2 for r in line) == pytest.approx(3)
    huge = whiten([[1e30, 0.0], [0.0, 1.0], [5.0, 1.0]])
    assert huge and all(r["deviation"] is None for r in huge if r["vec_id"] == 0)
