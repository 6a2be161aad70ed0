"""Shared Spark helpers for text columns, byte spans, and aggregation of fixed-size arrays."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_slices

# Arrow batches are split into slices of this many bytes of text to bound a task's working memory.
SLICE_BYTES = 2 << 20
CELL_SCHEMA = "cell long, value double"


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to string or binary values in slices of about `slice_bytes` bytes."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(values, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def compute_group_count(df: DataFrame, total_size: float, group_size: float) -> int:
    """Return the number of `group_size` groups needed for `total_size`, and at least one per shuffle partition."""
    return max(
        math.ceil(total_size / group_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def to_sparse_cells(array: np.ndarray) -> pa.RecordBatch:
    """Convert the non-zero entries of a task's array to rows of `CELL_SCHEMA`."""
    indices = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def sum_cells(cells_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task arrays in Spark. The driver collects at most `size` values, regardless of the task count."""
    sums = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def replace_spans(
    text: Column,
    spans: Column,
    replacer: Callable[[Column], Column] = lambda _: F.lit(""),
) -> Column:
    """Replace each span with `replacer(span)` and return the result as binary, in time linear in the text length.

    Spans are structs with `start` and `end` byte offsets, and must be sorted and non-overlapping.
    """

    def apply_replacements(data: Column) -> Column:
        def substr(start: Column, end: Column) -> Column:
            start = F.coalesce(start, F.lit(0))
            return F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        parts = F.transform(
            spans,
            lambda span, i: F.concat(
                substr(F.get(spans, i - 1).end, span.start), replacer(span)
            ),
        )
        suffix = substr(F.get(spans, F.size(spans) - 1).end, F.octet_length(data))
        return F.concat(F.array_join(parts, ""), suffix).cast("binary")

    # Bind the text as a lambda argument so that it is cast to binary once rather than once per span.
    return F.transform(F.array(text.cast("binary")), apply_replacements)[0]
