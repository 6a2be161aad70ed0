"""Primary and foreign key checks, run as jobs because file storage cannot enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import pack_key, unpack_key
from tillhouse.operators.rows import (
    drop_null_keys,
    all_not_null,
    stack_columns,
    union_all,
)

REFERENCE_COLUMNS = ("column_name", "value")
IS_NULL = "_is_null"


def find_primary_key_violations(
    table: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the duplicate and null values of the primary key column `key`.

    The result contains the key, `row_count` and any aggregates in `extra_aggs`.
    """
    counts_df = _aggregate_by_keys(
        table, [key], F.count("*").alias("row_count"), *extra_aggs
    )
    return counts_df.filter(F.col(IS_NULL) | (F.col("row_count") > 1)).drop(IS_NULL)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the non-null values of `key` in `child_df` that are missing from `parent_df`.

    The result contains the key, `row_count` and any aggregates over `child_df` in `extra_aggs`.
    """
    counts_df = _count_key_occurrences(
        drop_null_keys(child_df, key), parent_df, [key], *extra_aggs
    )
    return (
        counts_df.filter(F.col("held") == 0)
        .drop("held", IS_NULL)
        .withColumnRenamed("used", "row_count")
    )


def unpivot_foreign_keys(
    child_df: DataFrame, keys: Iterable[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot key columns of the same type into `column_name` and `value` in one scan, keeping `passthrough_cols`."""
    return child_df.select(
        *passthrough_cols,
        stack_columns({key: F.col(key) for key in keys}, *REFERENCE_COLUMNS),
    )


def find_orphan_references(
    unpivoted_df: DataFrame, parent_dfs: Mapping[str, DataFrame], *extra_aggs: Column
) -> DataFrame:
    """Like `find_orphan_keys`, but check all keys in the output of `unpivot_foreign_keys` at once."""
    counts_df = _count_key_occurrences(
        unpivoted_df.filter(all_not_null("value")),
        _union_parent_keys(parent_dfs),
        REFERENCE_COLUMNS,
        *extra_aggs,
    )
    return (
        counts_df.filter(F.col("held") == 0)
        .drop("held", IS_NULL)
        .withColumnRenamed("used", "row_count")
    )


def summarize_key_integrity(
    child_df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Check primary keys of the same type and the foreign keys that reference them, in a single scan of each table.

    Return one row per key with `column_name`, `parent_rows`, `broken_rows` (null or duplicate primary keys),
    `child_rows` and `orphan_rows`.
    """
    parent_count = F.col("held")
    child_count = F.col("used")
    is_null = F.col(IS_NULL)
    metrics = {
        "parent_rows": parent_count,
        "broken_rows": F.when(is_null | (parent_count > 1), parent_count),
        "child_rows": child_count,
        "orphan_rows": F.when(~is_null & (parent_count == 0), child_count),
    }

    def summarize_key(key: str) -> Column:
        is_key = F.col("column_name") == key
        sums = [
            F.zeroifnull(F.sum(F.when(is_key, row_count))).alias(name)
            for name, row_count in metrics.items()
        ]
        return F.struct(F.lit(key).alias("column_name"), *sums)

    counts_df = _count_key_occurrences(
        unpivot_foreign_keys(child_df, parent_dfs),
        _union_parent_keys(parent_dfs),
        REFERENCE_COLUMNS,
    )
    return counts_df.agg(
        F.array(*map(summarize_key, parent_dfs)).alias("summaries")
    ).select(F.inline("summaries"))


def _union_parent_keys(parent_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            parent_df.select(F.lit(key), key).toDF(*REFERENCE_COLUMNS)
            for key, parent_df in parent_dfs.items()
        ]
    )


def _count_key_occurrences(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the occurrences of each key value in the parent (`held`) and the child (`used`).

    A single aggregation over the union of both tables replaces a join. It needs no sort and tolerates skew on either side.
    """
    combined_df = union_all(
        [child_df, parent_df.select(*keys, F.lit(True).alias("_in_parent"))]
    )
    parent_count = F.count("_in_parent").alias("held")
    child_count = F.count_if(F.isnull("_in_parent")).alias("used")
    return _aggregate_by_keys(combined_df, keys, parent_count, child_count, *extra_aggs)


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, packing the last for the shuffle if it is a string. `IS_NULL` checks it without unpacking."""
    *leading_keys, key = keys
    is_string = df.select(key).dtypes[0][1] == "string"
    value = F.col("_value")
    aggregated_df = df.groupBy(
        *leading_keys,
        (pack_key(F.col(key)) if is_string else F.col(key)).alias("_value"),
    ).agg(*aggregates)
    output_cols = {
        "_value": unpack_key(value) if is_string else value,
        IS_NULL: value.isNull(),
    }
    return aggregated_df.withColumns(output_cols).withColumnRenamed("_value", key)
