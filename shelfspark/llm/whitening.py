"""Whiten embeddings: project them on their leading directions, each with
variance one and none correlated with another.

Sums and products of whole-number vectors are added up exactly on the tasks, so
the covariance doesn't depend on how rows are dealt. Its eigenvalues are found
by spectrum slicing: the inertia of L D L' for a shifted matrix tells how many
eigenvalues lie below the shift. Counts close in on each leading eigenvalue
until it stands alone, Rayleigh quotient iteration then gives it and its vector
to full precision, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


# --------------------------------------------------------------------------- #
# Eigenvalues by slicing the spectrum
# --------------------------------------------------------------------------- #
def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of
    the symmetric `a` (Householder), on which a count takes one step a row."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.sqrt(x @ x), x[0])
        size = x @ x
        if size == 0:
            continue
        b = a[k + 1 :, k + 1 :]
        p = 2 / size * (b @ x)
        q = p - (x @ p) / size * x
        b -= np.outer(x, q) + np.outer(q, x)
        a[k + 1 :, k] -= 2 / size * (x @ a[k + 1 :, k]) * x
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: the negative pivots in D of
    L D L' = matrix - shift."""
    least = EPS * max(float(np.abs(diagonal).max()), float(np.abs(off).max(initial=0)), 1e-300)
    pivot, below = diagonal[0] - shifts, np.zeros(len(shifts), np.int64)
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - shifts - off[k - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def _rayleigh(a: np.ndarray, start: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector of `a` nearest `start`, at right angles to
    those found. The first steps keep the shift, so that the vector turns to the
    wanted one; then the shift follows the Rayleigh quotient."""
    scale = float(np.abs(a).sum(axis=1).max())
    x = np.random.default_rng(seed).standard_normal(len(a))
    shift = start
    for step in range(12):
        # A hair beside the eigenvalue, where the matrix could not be solved.
        try:
            x = np.linalg.solve(a - shift * np.eye(len(a)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(a - (shift + 4 * EPS * scale) * np.eye(len(a)), x)
        for _ in range(2):
            x -= found.T @ (found @ x)
            x /= np.sqrt(x @ x)
        value = float(x @ a @ x)
        if step >= 3:
            shift = value
        if step > 3 and np.abs(a @ x - value * x).max() <= 4 * EPS * scale:
            break
    return value, x


def leading_eigenpairs(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` greatest eigenvalues of a covariance, falling, and their unit
    eigenvectors as rows, each with its largest entry above 0. Eigenvalues that
    rounding can't tell from 0 are left out; equal ones get vectors at right angles."""
    d, total = len(a), float(np.trace(a))
    if not d or not total > 0:
        return np.zeros(0), np.zeros((0, d))
    diagonal, off = tridiagonal(a / total)
    a = a / total
    slack = 8 * d * EPS
    # The k-th greatest lies where the count passes d - k.
    rank = d - np.arange(1, min(most, d) + 1)
    low, high = np.full(len(rank), -slack), np.full(len(rank), 1 + slack)
    values, vectors = [], np.zeros((0, d))

    def halve(some: np.ndarray) -> None:
        middle = (low[some] + high[some]) / 2
        up = count_below(diagonal, off, middle) <= rank[some]
        low[some], high[some] = np.where(up, middle, low[some]), np.where(up, high[some], middle)

    def crowded() -> np.ndarray:
        """Whose interval, or one of its width on either side, holds another eigenvalue."""
        width = high - low
        near = count_below(diagonal, off, high + width) - count_below(diagonal, off, low - width)
        return np.flatnonzero((near > 1) & (width > slack / 4))

    while len(some := crowded()):
        halve(some)
    for k in range(len(rank)):
        while True:
            value, vector = _rayleigh(a, (low[k] + high[k]) / 2, vectors, k)
            below, upto = count_below(diagonal, off, np.array([value - slack, value + slack]))
            if below <= rank[k] < upto or high[k] - low[k] <= slack / 4:
                break
            halve(np.array([k]))
        if value <= slack:
            break
        values.append(value * total)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


# --------------------------------------------------------------------------- #
# Sums over all vectors
# --------------------------------------------------------------------------- #
def _matrix(batch: pa.RecordBatch, center: np.ndarray) -> np.ndarray:
    """The vectors of a batch, less the centre, as whole numbers."""
    return batch.column("x").flatten().to_numpy().reshape(-1, len(center)) - center


def _products(y: np.ndarray) -> np.ndarray:
    """y' y for whole numbers, exactly: as floats where they hold all sums, else as Python's integers."""
    if float(np.abs(y).max(initial=0)) ** 2 * len(y) < 2.0**53:
        return (y.T.astype(float) @ y.astype(float)).astype(np.int64).astype(object)
    return y.T.astype(object) @ y.astype(object)


def _added_up(vectors: DataFrame, products: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of a square matrix made from each. A task sends one
    row for each entry on or above the diagonal."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(np.add, map(products, batches), 0)
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            cells = [Decimal(v) for v in total[i, j]] if kind.startswith("decimal") else total[i, j]
            kinds = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(cells, kinds)], ["i", "j", "v"])

    cells = vectors.select("x").mapInArrow(run, f"i long, j long, v {kind}").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = max(c.i for c in cells) + 1
    out = np.zeros((size, size), object)
    for c in cells:
        out[c.i, c.j] = out[c.j, c.i] = int(c.v) if kind.startswith("decimal") else c.v
    return out


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Per vector (vec_id, x: an array of whole numbers) and component: vec_id,
    component (from 1, by falling variance), n (vectors fitted), deviation (the
    vector's squared distance from the mean, times n^2, exact), whitened, explained
    (the component's share of all variance) and identity_error (how far the
    whitened vectors' covariance is from the identity, at most).

    All vectors are fitted and returned, also repeated ones and those without an
    id. Vectors that are null or empty, hold nulls, or differ in length from the most take no
    part. Directions without variance are no components: there may be fewer
    than asked for, and none where all vectors are equal or there are none.
    The driver holds matrices of the vectors' length squared.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.filter("size(x) > 0 and forall(x, c -> c is not null)").select("vec_id", "x")
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    d = length.d
    rows = rows.filter(F.size("x") == d)
    sums = rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast("decimal(19,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    n = sums[0].n
    # Centred on the whole number next to the mean; what is left of the mean, in nths, is taken off exactly.
    center = [round(int(r.s) / n) for r in sums]
    left = np.array([int(r.s) - n * c for r, c in zip(sums, center)], object)
    center = np.array(center, np.int64)
    gram = _added_up(rows, lambda b: _products(_matrix(b, center)), "decimal(38,0)")
    covariance = ((n * gram - np.outer(left, left)) / (n * n)).astype(float)
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    mean, turn = (left / n).astype(float), (axes / np.sqrt(values)[:, None]).T

    def whitened(y: np.ndarray) -> np.ndarray:
        return (y - mean) @ turn

    spread = _added_up(rows, lambda b: (w := whitened(_matrix(b, center))).T @ w, "double").astype(float) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            y = _matrix(batch, center)
            away = ((n * y.astype(object) - left) ** 2).sum(axis=1) if len(y) else []
            size = len(y) * k
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(y)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                    pa.array(np.full(size, n, np.int64)),
                    pa.array([Decimal(v) for v in away for _ in range(k)], pa.decimal128(38, 0)),
                    pa.array(whitened(y).ravel()),
                    pa.array(np.tile(explained, len(y))),
                    pa.array(np.full(size, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/64, on their 32 leading directions. One with a
    null or an entry that isn't a finite number below 2^40 takes no part. A
    deviation too great for a long is null."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    whole = F.when(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40)), F.col("embedding"))
    x = F.transform(whole, lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(table.select("vec_id", x.alias("x"))).withColumn("deviation", F.col("deviation").try_cast("long"))
