"""Whitening of embeddings along their main components.

The components are found by Chebyshev-filtered subspace iteration. The vectors
stay distributed: every step of the polynomial is one pass that multiplies the
centred vectors' covariance with a narrow block of directions. The driver only
holds that block, orthonormalises it and solves the small projected problem,
until the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, runs_on_executors

runs_on_executors(__name__)

# A component is certified when its residual is below this share of the largest variance.
TOLERANCE = 1e-13
# The polynomial's degree, and how much more it may raise the first component than the last one.
DEGREE, SPREAD = 12, 1e7


@dataclass
class Whitener:
    """``n`` fitted vectors with their ``mean``; ``axes`` has a component a
    column, ``variances`` their eigenvalues; ``total`` is the variance over all
    dimensions; ``error`` the largest entry of the whitened vectors'
    covariance minus the identity."""

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all of its entries are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over blocks of rows: each task adds up its
    own, Spark adds the tasks' sums entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])


def filtered(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, cut: float, degree: int) -> np.ndarray:
    """``block`` under the Chebyshev polynomial that stays small on variances
    from 0 to ``cut`` and grows fast above; ``image`` is ``apply(block)``."""
    half = cut / 2
    before, now = block, image / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) / half - now) - before
    return now


def main_components(apply: Callable[[np.ndarray], np.ndarray], dimensions: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(variances, axes)`` of the ``k`` largest components of the symmetric
    matrix that ``apply`` multiplies with.

    The block is four times as wide as asked for. Where variances lie so close
    that a round gains less than a factor of 10, the block is widened, in the
    end to all dimensions, where the projected problem is the whole one.
    """
    draw = np.random.default_rng(0)
    block = np.linalg.qr(draw.standard_normal((dimensions, min(dimensions, 4 * k))))[0]
    last = np.inf
    while True:
        image = apply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left = np.linalg.norm(image[:, :k] - block[:, :k] * values[:k], axis=0).max()
        if left <= TOLERANCE * values[0] or block.shape[1] == dimensions:
            return values[:k], block[:, :k]
        cut = max(values[-1], 1e-9 * values[0])
        rise = np.arccosh(np.maximum(2 * values[[0, k - 1]] / cut - 1, 1))
        degree = int(np.clip(np.log(SPREAD) / max(rise[0] - rise[1], 1e-9), 1, DEGREE))
        new = filtered(apply, block, image, cut, degree)
        if left > last / 10:
            wider = min(dimensions - block.shape[1], block.shape[1])
            new = np.hstack([new / np.linalg.norm(new, axis=0), draw.standard_normal((dimensions, wider))])
        block, last = np.linalg.qr(new)[0], left


def fit(vectors: DataFrame, column: str, k: int = 8) -> Whitener | None:
    """Fit the ``k`` main components over all usable vectors.

    Vectors of another length than the most common one do not count. Components
    without variance (equal vectors, fewer vectors than components) are left
    out. No usable vector: None.
    """
    vector = F.col(column).cast("array<double>")
    lengths = vectors.filter(usable(vector)).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return None
    d, n = lengths
    rows = landed(vectors.filter(usable(vector) & (F.size(vector) == d)).select(vector.alias("x")), "vectors")
    mean = summed(rows, lambda x: x.sum(axis=0)) / n
    total = float(summed(rows, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / n
    if total == 0:
        return Whitener(n, mean, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)

    def apply(block: np.ndarray) -> np.ndarray:
        return summed(rows, lambda x: (x - mean).T @ ((x - mean) @ block)).reshape(block.shape) / n

    values, axes = main_components(apply, d, min(k, d))
    there = values > 1e-12 * values[0]
    values, axes = values[there], axes[:, there]
    scaled = axes / np.sqrt(values)
    covariance = summed(rows, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)).reshape(len(values), -1) / n
    return Whitener(n, mean, axes, values, total, float(np.abs(covariance - np.eye(len(values))).max()))


def whitened(model: Whitener, vector: Column) -> Column:
    """``vector`` centred, projected on the components and scaled to variance
    1 in each; null where it is not usable or has another length."""
    mean, scaled = model.mean, model.axes / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ scaled) if len(x) else [], dtype=object)

    fits = usable(vector) & (F.size(vector) == len(mean))
    blank = F.array(*[F.lit(0.0)] * len(mean))
    return F.when(fits, project(F.when(fits, vector).otherwise(blank)))
