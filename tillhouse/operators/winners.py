"""Deduplication to one row per key.

These functions use aggregates instead of ranking windows. Each task partially aggregates its rows before the
shuffle, so a hot key that holds a third of the table costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import named

OrderColumns = Sequence[str | Column]


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: OrderColumns
) -> DataFrame:
    """Return the first row per key by `order` (ascending, nulls first). The remaining columns break ties."""
    return _select_first_or_last_per_key(frame, keys, order, F.min)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: OrderColumns
) -> DataFrame:
    """Return the last row per key by `order` (ascending, nulls first). The remaining columns break ties."""
    return _select_first_or_last_per_key(frame, keys, order, F.max)


def _select_first_or_last_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: OrderColumns,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        named(col) if isinstance(col, str) else col.alias(f"_rank_{index}")
        for index, col in enumerate(order)
    ]
    key_and_sort_names = {*keys, *(col for col in order if isinstance(col, str))}
    remaining_cols = [
        named(name) for name in frame.columns if name not in key_and_sort_names
    ]
    deduplicated_df = frame.groupBy(*keys).agg(
        agg_fn(F.struct(*sort_cols, *remaining_cols)).alias("_winner")
    )
    selected_row = F.col("_winner")
    return deduplicated_df.select(
        *(
            name if name in keys else selected_row[name].alias(name)
            for name in frame.columns
        )
    )
