"""Window functions over ordered data that is too large for a single task.

Spark processes each window partition in one task, which does not scale to a global ordering or to an
ordering within a hot key. `OrderedSpans` splits the ordered rows into spans, evaluates the window within each
span, and uses one aggregate row per span to propagate values across span boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.rows import stack_columns
from tillhouse.session import materialize

SPAN_COLUMN = "_span"


@dataclass(frozen=True)
class OrderedSpans:
    """Rows grouped by `within`, sorted ascending by `order`, and split into consecutive spans.

    The `order` columns must be unique within a group, and the grouping columns must not be null.
    """

    spanned: DataFrame
    order: tuple[str, ...]
    within: tuple[str, ...]

    @classmethod
    def by_ranges(
        cls, df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
    ) -> OrderedSpans:
        """Range-partition the rows into spans of roughly equal size, regardless of value distribution.

        Spark resamples the range boundaries for every plan, so the result is materialized once and reused.
        """
        partitioned_df = df.repartitionByRange(*within, *order).withColumn(
            SPAN_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), tuple(order), tuple(within))

    @classmethod
    def by_prefix(
        cls,
        df: DataFrame,
        prefix: Column,
        order: Sequence[str],
        within: Sequence[str] = (),
    ) -> OrderedSpans:
        """Split the rows by a value that is non-decreasing in the sort order, such as a timestamp's month.

        This saves a shuffle when the number of rows per prefix is known to be bounded.
        """
        return cls(df.withColumn(SPAN_COLUMN, prefix), tuple(order), tuple(within))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal span column."""
        return self.spanned.drop(SPAN_COLUMN)

    def with_next(self, name: str, columns: Sequence[str]) -> OrderedSpans:
        """Add the next row's `columns` as the struct `name`, which is null for the last row of a group."""
        value = F.struct(*columns)
        first_value = F.min(F.struct(*self.order, value.alias("_value")))["_value"]
        joined_df = self._carry(
            {name: first_value}, lambda col, window: F.lead(col).over(window)
        )
        next_value = F.coalesce(F.lead(value).over(self._inside()), F.col(name))
        return replace(self, spanned=joined_df.withColumn(name, next_value))

    def with_running_sums(self, **values: Column) -> OrderedSpans:
        """Add a cumulative sum per group, including the current row, for each non-null expression."""
        joined_df = self._carry(
            {name: F.sum(value) for name, value in values.items()},
            lambda total, window: F.sum(total).over(window) - total,
        )
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.col(name) + F.sum(value).over(running_window)
            for name, value in values.items()
        }
        return replace(self, spanned=joined_df.withColumns(sums))

    def with_latest(self, name: str, value: Column) -> OrderedSpans:
        """Forward-fill `value`: add the last non-null value at or before the current row as `name`."""
        last_value = F.max(
            F.when(value.isNotNull(), F.struct(*self.order, value.alias("_value")))
        )["_value"]
        joined_df = self._carry(
            {name: last_value},
            lambda col, window: F.last(col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest_value = F.coalesce(F.last(value, True).over(running_window), F.col(name))
        return replace(self, spanned=joined_df.withColumn(name, latest_value))

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.within, SPAN_COLUMN).orderBy(*self.order)

    def _carry(
        self,
        aggregates: Mapping[str, Column],
        window_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each span, apply `window_fn` across a group's spans, and join the result back to the rows."""
        join_keys = [*self.within, SPAN_COLUMN]
        cross_span_window = Window.partitionBy(*self.within).orderBy(SPAN_COLUMN)
        span_aggregates_df = (
            self.spanned.groupBy(*join_keys)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .withColumns(
                {name: window_fn(F.col(name), cross_span_window) for name in aggregates}
            )
        )
        return self.spanned.join(span_aggregates_df, join_keys)


def as_of_join(
    events_df: DataFrame,
    changes_df: DataFrame,
    *,
    key: str,
    time: str,
    event_id: str,
    name: str,
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event time, as the struct `name`.

    Both DataFrames must have the `key` and `time` columns, and `changes_df` must be unique on that pair.
    Events with a null key, a null time or no matching change get null. The inputs are unioned and sorted
    together, so the work is linear even when one key has both many events and many changes.
    """
    has_key_and_time = F.col(key).isNotNull() & F.col(time).isNotNull()
    payload = F.struct(*(column for column in changes_df.columns if column != key))
    valid_changes_df = changes_df.filter(has_key_and_time).select(
        key, time, payload.alias("_change")
    )
    # Changes have a null event ID and nulls sort first, so a change precedes events with the same timestamp.
    union_df = events_df.unionByName(
        valid_changes_df, allowMissingColumns=True
    ).withColumn("_key", F.struct(key))
    spans = OrderedSpans.by_ranges(union_df, [time, event_id], within=["_key"])
    return (
        spans.with_latest(name, F.col("_change"))
        .rows.filter(F.col("_change").isNull())
        .select(*events_df.columns, name)
    )


def collapse_runs(
    df: DataFrame, *, key: str, order: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions for each key, with one row per run of consecutive identical states.

    The first column of `order` is the timestamp. The result contains the key, `version`, the state columns,
    `valid_from`, `valid_to` (null for the current version) and `times_seen`.
    """
    time_col = order[0]
    next_row = F.col("_next")
    next_state = F.struct(*(next_row[name].alias(name) for name in state))
    is_run_end = next_row.isNull() | ~next_state.eqNullSafe(F.struct(*state))
    spans = (
        OrderedSpans.by_ranges(df.select(key, *order, *state), order, within=[key])
        .with_next("_next", [time_col, *state])
        .with_running_sums(_ended=is_run_end.cast("int"))
    )
    version = (1 + F.col("_ended") - is_run_end.cast("int")).cast("int")
    return spans.rows.groupBy(key, version.alias("version"), *state).agg(
        # Wrap in a struct so that a null timestamp, meaning "valid from the start", counts as the minimum.
        F.min(F.struct(time_col))[time_col].alias("valid_from"),
        F.max(F.when(is_run_end, next_row[time_col])).alias("valid_to"),
        F.count("*").alias("times_seen"),
    )


def with_quantile_scores(df: DataFrame, bands: int, **measures: Column) -> DataFrame:
    """Add a score from 1 to `bands` for each non-null measure, based on the exact fraction of rows below it.

    Only distinct values are ranked, and only the lower bound of each band is applied back to the rows,
    so a very frequent value causes no skew. `df` is scanned three times.
    """
    measures = {
        name: measure.cast("decimal(38,6)") for name, measure in measures.items()
    }
    counts_df = (
        df.select(stack_columns(measures, "measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranked_df = (
        OrderedSpans.by_ranges(counts_df, ["value"], within=["measure"])
        .with_running_sums(so_far=F.col("count"))
        .rows
    )
    rows_below = F.col("so_far") - F.col("count")
    row_count = df.count()

    def build_lower_bounds(name: str) -> Column:
        conditions = [
            (F.col("measure") == name) & (bands * rows_below >= band * row_count)
            for band in range(1, bands)
        ]
        return F.array_compact(
            F.array(*(F.min(F.when(cond, F.col("value"))) for cond in conditions))
        ).alias(name)

    lower_bounds = ranked_df.agg(*map(build_lower_bounds, measures)).first()
    return df.withColumns(
        {
            name: sum(
                ((measure >= bound).cast("int") for bound in lower_bounds[name]),
                F.lit(1),
            )
            for name, measure in measures.items()
        }
    )
