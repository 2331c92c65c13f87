"""Embeddings as whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a component; larger ones count as this.
LIMIT = 2**31


def integer_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """Rows (vec_id, x) with x = floor(scale * component), for every vector without null or non-finite components.

    Vectors shorter than the longest one get zeros for the components they lack.
    """
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(v, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c * scale))).cast("bigint"))
    picked = rows.where(fine).select(F.col(vec_id).cast("bigint").alias("vec_id"), whole.alias("x"))
    longest = picked.agg(F.max(F.size("x"))).first()[0] or 0
    lacking = F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("x"))
    return picked.withColumn("x", F.when(F.size("x") == longest, F.col("x")).otherwise(F.concat("x", lacking)))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of 64-bit integers."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def as_long(exact: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as 64-bit ones; what doesn't fit becomes the nearest that does."""
    return np.clip(exact, 1 - 2**63, 2**63 - 1).astype(np.int64)
