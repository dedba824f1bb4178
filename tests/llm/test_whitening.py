"""Whitening against a dense eigendecomposition of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(rows)], "i int, v array<double>").repartition(3)


def compare(spark, x: np.ndarray, odd: list = []):
    vectors = frame(spark, [*x, *odd])
    model = whitening.fit(vectors, "v", 4)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    k = len(model.variances)
    assert model.n == len(x) and model.error < 1e-9
    assert model.variances == pytest.approx(values[::-1][:k], rel=1e-9)
    assert model.total == pytest.approx(values.sum(), rel=1e-9)
    got = vectors.select("i", whitening.whitened(model, F.col("v")).alias("w")).orderBy("i").collect()
    assert [r["w"] for r in got[len(x):]] == [None] * len(odd)
    want = centred @ axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    found = np.array([r["w"] for r in got[:len(x)]])
    assert found * np.sign((found * want).sum(axis=0)) == pytest.approx(want, abs=1e-8)
    return k


def test_flat_steep_and_wide_spectra(spark):
    draw = np.random.default_rng(0)
    assert compare(spark, draw.standard_normal((300, 40)) * np.linspace(1, 2, 40) + 1000) == 4
    assert compare(spark, draw.standard_normal((300, 40)) * 10.0 ** -np.arange(0, 4, 0.1)) == 4
    assert compare(spark, draw.standard_normal((50, 3)) * [1, 2, 3]) == 3


def test_odd_vectors_do_not_count(spark):
    x = np.random.default_rng(1).standard_normal((60, 5)) * [1, 2, 3, 4, 5]
    odd = [None, [], [1, 2, None, 4, 5], [np.nan] * 5, [np.inf] * 5, [1, 2], [1] * 6]
    assert compare(spark, np.vstack([x, x[:7], x[:7]]), odd) == 4


def test_fewer_directions_than_components(spark):
    line = np.outer(np.arange(20), [1, 2, 3, 4, 5, 6, 7, 8])
    assert compare(spark, line.astype(float)) == 1


def test_equal_vectors_and_none(spark):
    same = frame(spark, [[1, 2]] * 3)
    model = whitening.fit(same, "v")
    assert (model.n, len(model.variances)) == (3, 0)
    assert [list(r[0]) for r in same.select(whitening.whitened(model, F.col("v"))).collect()] == [[]] * 3
    assert whitening.fit(frame(spark, [None, []]), "v") is None
