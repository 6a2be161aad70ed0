"""Helpers shared by the two vector searches: input validation, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_lists, concat_ranges, run_offsets


def filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the valid rows as `id`, `vector` and `square` (the squared L2 norm).

    A row is dropped if its key or vector is null, or if any component is null or non-finite. Rows are deduplicated
    by key, keeping the smallest vector.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    valid = rows.filter(
        F.col("id").isNotNull() & (_squared_norm(F.col("vector")) < float("inf"))
    )
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", _squared_norm(F.col("vector")))
    )


def measure(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum squared norm."""
    count, max_dim, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    return count, max_dim or 0, max_squared_norm or 0.0


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding any with fewer than `dim` components."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def rank_top_k(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each query's top `k` distinct ids. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(ids[order]) != 0) | (np.diff(queries[order]) != 0)
    order = order[is_first]
    ranks = concat_ranges(1, np.diff(run_offsets(queries[order])))
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
