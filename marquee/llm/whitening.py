"""Whiten embeddings: project them on their leading principal components, scaled to unit variance.

Entries are rounded down to a grid first, so that sums and duplicates are exact. Copies of
one vector count once in the statistics. The covariance is summed by tasks from centred
vectors; its leading eigenvectors are found on Spark's driver, which holds one square matrix
of the vectors' length and nothing that grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import run_dir

#: Entries are multiples of one over this.
GRID = 256
#: Directions with a smaller share of the largest variance are rounding errors.
MIN_SHARE = 1e-12
_LONG = np.iinfo(np.int64).max


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal and the orthogonal basis ``q``, ``a = q t q'``."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_values(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.abs(np.append(e, 0)) + np.abs(np.insert(e, 0, 0))
    low, high = np.full(k, (d - reach).min()), np.full(k, (d + reach).max())
    least = max(np.abs(low[0]), np.abs(high[0])) * np.finfo(float).eps ** 2 + np.finfo(float).tiny
    wanted = len(d) - np.arange(k)
    while True:
        x = (low + high) / 2
        if ((x <= low) | (x >= high)).all():
            return x
        # The number of negative pivots of t - x is the number of eigenvalues below x.
        pivot, below = np.ones(k), np.zeros(k, int)
        for own, beside in zip(d, np.insert(e, 0, 0)):
            pivot = own - x - beside ** 2 / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, x, low), np.where(below < wanted, high, x)


def solve_shifted(d: np.ndarray, e: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(t - shift) x = b`` for a tridiagonal ``t`` by elimination with row exchanges."""
    n = len(d)
    rows = [(0.0, 0.0, 0.0)] * n
    b = b.copy()
    now = (d[0] - shift, e[0] if n > 1 else 0.0, 0.0)
    for i in range(n - 1):
        below = (e[i], d[i + 1] - shift, e[i + 1] if i + 2 < n else 0.0)
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            b[i], b[i + 1] = b[i + 1], b[i]
        if now[0] == 0:
            now = (least, *now[1:])
        factor = below[0] / now[0]
        rows[i] = now
        b[i + 1] -= factor * b[i]
        now = (below[1] - factor * now[1], below[2] - factor * now[2], 0.0)
    rows[-1] = now if abs(now[0]) > least else (least, 0.0, 0.0)
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        p, q, r = rows[i]
        x[i] = (b[i] - q * x[i + 1] - r * x[i + 2]) / p
    return x[:n]


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    d, e, q = tridiagonal(a)
    values = leading_values(d, e, min(k, len(d)))
    scale = max(np.abs(d).max(initial=0), np.abs(e).max(initial=0)) or 1.0
    rng = np.random.default_rng(0)
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        # Vectors of values close to each other are only found apart if each stays at right angles to the others.
        close = [found[j] for j in range(i) if values[j] - value <= 1e-3 * scale]
        x = rng.standard_normal(len(d))
        for _ in range(5):
            x = solve_shifted(d, e, value, x / np.linalg.norm(x), scale * np.finfo(float).eps)
            x /= np.linalg.norm(x)
            for _ in range(2):
                for other in close:
                    x -= (x @ other) * other
            x /= np.linalg.norm(x)
        found.append(x)
    return values, np.array(found).reshape(len(values), len(d)) @ q.T


@dataclass
class Whitening:
    """What whitening needs to know of all vectors; ``sums`` are exact, ``axes`` has a scaled component in each row."""

    n: int
    sums: list[int]
    largest: int
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def on_grid(vector: Column) -> Column:
    """The entries in grid steps, rounded down; null if the vector is null, empty or has an entry that is no number."""
    def usable(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    entries = vector.cast("array<double>")
    return F.when(F.forall(entries, usable) & (F.size(entries) > 0), F.transform(entries, lambda v: F.floor(v * GRID)))


def _cells(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Sum of the products of all pairs of centred coordinates, along ``axes`` if given."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(mean) if axes is None else len(axes)
        total, first = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"]) - mean
                x = x if axes is None else x @ axes.T
                total += x.T @ x
                first += x.sum(0)
        yield pd.DataFrame({"cell": np.arange(width * width + width), "total": np.concatenate([total.ravel(), first])})

    parts = vectors.mapInPandas(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    width = len(mean) if axes is None else len(axes)
    out = np.zeros(width * width + width)
    for cell, total in parts:
        out[cell] = total
    return out


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    cells = _cells(vectors, mean, axes)
    width = len(mean) if axes is None else len(axes)
    # The mean is rounded, so what is left of it is taken off.
    left = cells[width * width:] / n
    out = cells[:width * width].reshape(width, width) / n - np.outer(left, left)
    return (out + out.T) / 2


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int], int]:
    """Number of vectors, exact sum of each coordinate, and the largest absolute value."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"at": np.arange(width), "n": len(x), "high": (x >> 32).sum(0), "low": (x & 0xFFFFFFFF).sum(0),
                                    "largest": np.maximum(x.max(0), -(x.min(0) + 1))})

    whole = "decimal(38,0)"
    rows = (vectors.mapInPandas(add, "at long, n long, high long, low long, largest long").groupBy("at")
            .agg(F.sum("n").alias("n"), F.sum(F.col("high").cast(whole)).alias("high"), F.sum(F.col("low").cast(whole)).alias("low"),
                 F.max("largest").alias("largest")).orderBy("at").collect())
    return rows[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in rows], max(r["largest"] for r in rows) + 1


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from the vectors ``x`` (grid steps); copies count once. None if there is no vector."""
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "vectors")
    vectors.select("x").distinct().write.parquet(path)
    vectors = spark.read.parquet(path)
    one = vectors.first()
    if one is None:
        return None
    n, sums, largest = _sums(vectors, len(one["x"]))
    mean = np.array([s / n for s in sums])
    covariance = _covariance(vectors, n, mean)
    values, axes = leading_components(covariance, components)
    held = values > max(MIN_SHARE * values[0], 0)
    axes = axes[held] / np.sqrt(values[held])[:, None]
    error = float(np.abs(_covariance(vectors, n, mean, axes) - np.eye(len(axes))).max()) if len(axes) else 0.0
    return Whitening(n, sums, largest, axes, (values[held] / np.trace(covariance)).tolist(), error)


def project(x: Column, fitted: Whitening) -> Column:
    """Struct of ``whitened`` (a value for each component) and ``deviation``.

    ``deviation`` is the squared distance from the mean in units of a grid step over the
    number of vectors, which makes it a whole number; null if a long cannot hold it.
    """
    n, sums = fitted.n, fitted.sums
    mean = np.array([s / n for s in sums])
    small = len(sums) * (2 * n * fitted.largest) ** 2 <= _LONG

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch) if len(batch) else np.zeros((0, len(sums)), np.int64)
            if small:
                deviation = pd.Series(((n * rows - np.array(sums, np.int64)) ** 2).sum(1), dtype="Int64")
            else:
                exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in rows]
                deviation = pd.Series([v if v <= _LONG else None for v in exact], dtype="Int64")
            yield pd.DataFrame({"whitened": pd.Series(list((rows - mean) @ fitted.axes.T), dtype=object), "deviation": deviation})

    return F.pandas_udf(run, "whitened array<double>, deviation long")(x)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row for each vector of ``embeddings`` (``vec_id``, ``embedding``) and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (see ``project``), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity). Vectors that are null, empty or hold an entry that is
    null or not finite are left out, as are those of another length than most (of equally
    frequent lengths, the longest). There are fewer components if the vectors vary in fewer
    directions, and no rows if they do not vary. Ids may be null or repeated.
    """
    rows = embeddings.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    fitted = lengths and fit(rows.where(F.size("x") == lengths["length"]), components)
    if not fitted or not len(fitted.axes):
        kind = rows.schema["vec_id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    found = rows.where(F.size("x") == lengths["length"]).select("vec_id", project(F.col("x"), fitted).alias("found"))
    return (found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, fitted.explained)), F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
