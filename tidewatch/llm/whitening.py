"""Whitening of embeddings: leading principal components, each scaled to unit variance.

Means and the centred covariance are summed over partitions, so only one matrix
of the vectors' length squared reaches the driver.  There it becomes tridiagonal
by Householder reflections; bisection on Sturm counts finds the leading
eigenvalues, and inverse iteration their eigenvectors, made orthogonal again
within clusters of close eigenvalues.  The components, a matrix of bounded size,
go to the executors, which project every vector where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ship_package

# Rows whose products are summed at a time.
SLICE_ROWS = 4096
# Eigenvalues below this share of the largest count as zero.
RANK_TOLERANCE = 1e-12
# Eigenvalues closer than this share of the matrix norm belong to one cluster.
CLUSTER_GAP = 1e-3
EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know about the vectors that it was fitted to."""

    count: int
    sums: list[int | float]  # per dimension, whole numbers for vectors of whole numbers
    centre: np.ndarray
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float


def finite(vector: Column) -> Column:
    """False for vectors that are null or hold null, NaN or infinite entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def column_sums(vectors: DataFrame, vector_col: str) -> tuple[int, list]:
    """The number of vectors and their sum per dimension; exact for whole numbers.

    All vectors must have the same length.
    """
    whole = vectors.schema[vector_col].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    kind = np.int64 if whole else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(0, dtype=kind)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), kind)
                total = rows.sum(0) + (total if count else 0)
                count += len(rows)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total])], ["n", "total"])

    found = vectors.select(vector_col).mapInArrow(partial, f"n long, total array<{'long' if whole else 'double'}>")
    sums = found.select("n", F.posexplode("total")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    rows = sums.orderBy("pos").collect()  # one row per dimension
    return (rows[0]["n"], [row["total"] for row in rows]) if rows else (0, [])


def covariance(vectors: DataFrame, vector_col: str, centre: np.ndarray, count: int) -> np.ndarray:
    """The covariance of ``count`` vectors around their mean, which ``centre`` gives up to rounding."""
    upper = np.triu_indices(len(centre))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, left = np.zeros((len(centre), len(centre))), np.zeros(len(centre))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = _matrix(batch.column(0).slice(start, SLICE_ROWS), np.float64) - centre
                total += rows.T @ rows
                left += rows.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([left, total[upper]])])], ["total"])

    found = vectors.select(vector_col).mapInArrow(partial, "total array<double>")
    sums = found.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos")
    total = sums.select("total").toPandas()["total"].to_numpy() / count  # bounded by the vectors' length squared
    left, products = total[: len(centre)], total[len(centre) :]
    matrix = np.zeros((len(centre), len(centre)))
    matrix[upper] = products
    matrix = matrix + np.triu(matrix, 1).T
    return matrix - np.outer(left, left)


def _matrix(vectors: pa.ListArray, kind: type) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(vectors), -1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the reflections (one unit vector or zero per column) of a symmetric matrix."""
    work = np.array(matrix, dtype=float)
    size = len(work)
    reflections = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        column = work[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        if length == 0:
            continue
        column[0] += np.copysign(length, column[0])
        unit = column / np.linalg.norm(column)
        reflections[k, k + 1 :] = unit
        rest = work[k + 1 :, k + 1 :]
        turned = rest @ unit
        turned -= (unit @ turned) * unit
        rest -= 2 * (np.outer(unit, turned) + np.outer(turned, unit))
        work[k + 1 :, k] -= 2 * unit * (unit @ work[k + 1 :, k])
    return np.diag(work).copy(), np.diag(work, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues of a tridiagonal matrix, falling, each halved down to rounding."""
    radius = np.concatenate([np.abs(beside), [0.0]]) + np.concatenate([[0.0], np.abs(beside)])
    norm = max(np.abs(diagonal).max() + radius.max(), np.finfo(float).tiny)
    low = np.full(wanted, (diagonal - radius).min() - EPSILON * norm)
    high = np.full(wanted, (diagonal + radius).max() + EPSILON * norm)
    squares, rank = np.concatenate([[0.0], beside**2]), np.arange(wanted)
    while np.any(high - low > 2 * EPSILON * np.maximum(np.abs(low), np.abs(high)) + EPSILON**2 * norm):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        # The pivots of the shifted matrix have as many positive signs as eigenvalues lie above the shift.
        above, pivot = np.zeros(wanted, dtype=int), np.ones(wanted)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot = np.where(np.abs(pivot) < EPSILON**2 * norm, -(EPSILON**2) * norm, pivot)
            above += pivot > 0
        low, high = np.where(above > rank, middle, low), np.where(above > rank, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve the shifted tridiagonal system, with row swaps; pivots of zero become ``smallest``."""
    size = len(diagonal)
    main = (diagonal - shift).tolist()
    above, second, right = [*beside.tolist(), 0.0], [0.0] * size, right.tolist()
    for i in range(size - 1):
        under, following, beyond = float(beside[i]), main[i + 1], above[i + 1]
        if abs(under) > abs(main[i]):
            factor = main[i] / under
            main[i], main[i + 1] = under, above[i] - factor * following
            above[i], above[i + 1], second[i] = following, -factor * beyond, beyond
            right[i], right[i + 1] = right[i + 1], right[i] - factor * right[i + 1]
        else:
            main[i] = main[i] or smallest
            factor = under / main[i]
            main[i + 1] = following - factor * above[i]
            right[i + 1] -= factor * right[i]
    solved = [0.0] * (size + 2)
    for i in range(size - 1, -1, -1):
        pivot = main[i] if abs(main[i]) > smallest else smallest
        solved[i] = (right[i] - above[i] * solved[i + 1] - second[i] * solved[i + 2]) / pivot
    return np.array(solved[:size])


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    At most ``wanted``, and none for eigenvalues that are zero up to rounding.
    """
    if not len(matrix) or not np.abs(matrix).max() > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(wanted, len(matrix)))
    values = values[values > RANK_TOLERANCE * values[0]]
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0)
    random, found, first = np.random.default_rng(1), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            first = i
        # Equal eigenvalues need shifts that differ a little to give different vectors.
        shift, vector = value - (i - first) * 4 * EPSILON * norm, random.normal(size=len(matrix))
        for _ in range(5):
            vector = _solve(diagonal, beside, shift, vector / np.linalg.norm(vector), EPSILON * norm)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                for other in found[first:i]:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    vectors = np.array(found)
    for unit in reflections[::-1]:
        vectors -= 2 * np.outer(vectors @ unit, unit)
    return values, vectors


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn the mean and the leading components of all vectors in a column of arrays of one length.

    There are fewer components than asked for where the vectors vary in fewer
    directions, and none for an empty table, a single vector or equal ones.
    Vectors must be ``finite``.
    """
    ship_package(vectors.sparkSession)
    count, sums = column_sums(vectors, vector_col)
    if not count:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = np.array([total / count for total in sums])
    spread = covariance(vectors, vector_col, centre, count)
    variances, found = leading_components(spread, components)
    return Whitening(count, sums, centre, found, variances, float(np.trace(spread)))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add ``name``: every vector's whitened coordinates, one per component; an existing column is replaced."""
    centre, scaled = fitted.centre, (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    @F.pandas_udf("array<double>")
    def project(vector: pd.Series) -> pd.Series:
        if vector.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(vector.to_list()) - centre) @ scaled))

    return vectors.withColumn(name, project(F.col(vector_col)))


def identity_error(whitened: DataFrame, vector_col: str, count: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    width = len(column_sums(whitened, vector_col)[1])
    if not width:
        return 0.0
    return float(np.abs(covariance(whitened, vector_col, np.zeros(width), count) - np.eye(width)).max())
