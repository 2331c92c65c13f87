"""Whiten embeddings: principal components by pivoted Cholesky and one-sided Jacobi rotations.

The scatter of the distinct vectors is summed on executors; only this matrix of
dimension by dimension numbers reaches the driver. Its pivoted Cholesky factor
L is triangular up to the order of its rows. Rotating pairs of L's columns until
all are orthogonal leaves L L^T as it is, so the columns' squared norms are the
eigenvalues and the normalised columns the eigenvectors, without ever squaring
the factor again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.integers import as_long, integer_vectors, matrix
from marquee.session import fresh_dir

EPSILON = np.finfo(float).eps


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Factor L with a = L L^T; each column takes the largest variance left, until rounding errors remain."""
    factor, rest = np.zeros(a.shape), np.diag(a).astype(float)
    least = len(a) * EPSILON * rest.max(initial=0)
    for k in range(len(a)):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[np.isneginf(rest)] = 0
        factor[:, k] = column
        rest = rest - column**2
        rest[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each step turns disjoint pairs; a sweep meets every pair once."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, tolerance = np.arange(columns.shape[1]), EPSILON * np.sqrt(len(factor))
    for _ in range(most_sweeps):
        turned = False
        for _ in order[1:]:
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            dot, aa, bb = (a * b).sum(axis=0), (a * a).sum(axis=0), (b * b).sum(axis=0)
            skew = np.abs(dot) > tolerance * np.sqrt(aa * bb)
            half = np.where(skew, bb - aa, 0) / np.where(skew, 2 * dot, 1)
            tangent = np.where(skew, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            turned |= bool(skew.any())
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns[:, : factor.shape[1]]


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues above zero, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]


def summed(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the matrices that ``make`` gives for blocks of the column x; each task adds up its own blocks first."""

    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + make(matrix(batch["x"]))
        if np.ndim(total):
            i, j = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, total.ravel())], ["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(run, f"i bigint, j bigint, value {kind}")
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).orderBy("i", "j").toPandas()
    rows = found["i"].max() + 1 if len(found) else 0
    return found["value"].to_numpy().reshape(rows, len(found) // max(rows, 1))


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256, most: int = 4) -> DataFrame:
    """Coordinates of every vector along the leading components, scaled to unit variance.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (sum
    over dimensions of (n * x - sum)^2), whitened, explained (the component's
    share of all variance), identity_error (how far the distinct vectors'
    covariance is from the identity afterwards). x is floor(scale * component).

    The model is fitted on each distinct x once, so copies carry no weight.
    Vectors that are null or hold null or non-finite components are left out;
    missing last components count as 0. Directions without variance can't be
    scaled and give no rows, so a single distinct vector gives none at all.
    Deviations above the largest bigint are given as that.
    """
    session = rows.sparkSession
    result = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = integer_vectors(rows, vec_id, vector, scale)
    folder = fresh_dir(session, "distinct_vectors")
    vectors.select("x").distinct().write.parquet(folder)
    distinct = session.read.schema("x array<bigint>").parquet(folder)
    n = distinct.count()
    total = summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "bigint").ravel() if n else np.zeros(0)
    if not len(total):
        return session.createDataFrame([], result)
    mean = total / n

    def scatter(axes: np.ndarray) -> np.ndarray:
        def make(x):
            y = (x - mean) @ axes
            return y.T @ y

        return summed(distinct, make, "double")

    covariance = scatter(np.eye(len(mean))) / n
    values, axes = principal_axes(covariance)
    values, axes = values[:most], axes[:, :most]
    if not len(values):
        return session.createDataFrame([], result)
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)
    error = float(np.abs(scatter(scaled) / n - np.eye(len(values))).max())

    def project(batches):
        for batch in batches:
            if len(batch):
                x, k = matrix(batch["x"]), len(values)
                apart = (np.abs(x).max(initial=0) + np.abs(mean).max()) * n
                off = n * (x if apart**2 * len(mean) < 2**62 else x.astype(object)) - total
                columns = (
                    np.repeat(batch["vec_id"].to_pandas().astype("Int64"), k),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    np.full(len(x) * k, n),
                    np.repeat(as_long((off * off).sum(axis=1)), k),
                    ((x - mean) @ scaled).ravel(),
                    np.tile(explained, len(x)),
                    np.full(len(x) * k, error),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in result.split(", ")])

    return vectors.mapInArrow(project, result)
