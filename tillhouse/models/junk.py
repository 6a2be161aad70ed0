"""Detect junk rows by profiling value patterns, so new kinds are caught without manually maintained rules."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.rows import AllowList, compute_once, stack_columns, union_all
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.rules import parsed
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import DIMENSIONS, Table

# A pattern is common if at least this share of a column's values has it, so a column has at most 20 common patterns.
MIN_COMMON_SHARE = 0.05
# A column is categorical if at least `FEWEST_LABELS` labels, each in `LABEL_SHARE` of the rows, cover nearly all rows.
# With fewer labels it is a flag or a code, where a rare value is just a routine data quality issue.
FEWEST_LABELS = 4
LABEL_SHARE = 0.01
LABEL_COVERAGE = 0.9
# In smaller tables, a rare but valid label is indistinguishable from an invalid one.
MIN_ROWS_TO_LEARN_LABELS = 1000


def shape(text: Column) -> Column:
    """Return a value's pattern: its character classes and the order of magnitude of its length, such as `Aa_:3`."""
    char_class_checks = {
        "A": text != F.lower(text),
        "a": text != F.upper(text),
        "9": text.rlike(r"\d"),
        "_": text.contains(" "),
        ".": text.rlike(r"\p{Punct}"),
    }
    char_classes = [
        F.when(condition, symbol) for symbol, condition in char_class_checks.items()
    ]
    length_bucket = F.floor(F.log2(F.octet_length(text) + 1)).cast("string")
    return F.when(text.isNull(), "null").otherwise(
        F.concat_ws("", *char_classes, F.lit(":"), length_bucket)
    )


def detect_junk_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag rows in the five dimension sources that are corrupt or lack a common label in a categorical column.

    A row is corrupt if most of its values have an uncommon pattern for their column; routine data quality issues
    affect only one or two. Categorical columns and their common labels are also inferred from the data. Pattern
    frequencies are written to `value_shapes` and flagged rows to `odd_rows`. `listed_as_junk` indicates whether the
    manually maintained rules agree, and `odd_rows_quality` summarizes that agreement per source.
    """
    raw_dfs = {table: read_table(spark, data_dir, table.source) for table in DIMENSIONS}
    warehouse = Warehouse(spark, output_dir)
    staged_patterns = warehouse.stage(
        "value_shapes",
        union_all(
            [_compute_pattern_frequencies(table, df) for table, df in raw_dfs.items()]
        ),
    )

    common_patterns = {
        table.source: {name: [] for name in _get_string_columns(df)}
        for table, df in raw_dfs.items()
    }
    for row in (
        warehouse.scan(staged_patterns)
        .filter(F.col("share") >= MIN_COMMON_SHARE)
        .collect()
    ):
        common_patterns[row.table_name][row.column_name].append(row.shape)
    anomalies_df = union_all(
        [
            _find_anomalous_rows(table, df, common_patterns[table.source])
            for table, df in raw_dfs.items()
        ]
    )
    staged_anomalies = warehouse.stage("odd_rows", anomalies_df)

    warehouse.commit(
        staged_patterns,
        staged_anomalies,
        warehouse.stage(
            "odd_rows_quality",
            _compute_detection_metrics(raw_dfs, warehouse.scan(staged_anomalies)),
        ),
    )
    return warehouse.read("odd_rows")


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _compute_pattern_frequencies(table: Table, df: DataFrame) -> DataFrame:
    pattern_exprs = {name: parsed(name, shape) for name in _get_string_columns(df)}
    patterns_df = df.select(stack_columns(pattern_exprs, "column_name", "shape"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    counts_df = patterns_df.groupBy("column_name", "shape").count()
    return counts_df.select(
        F.lit(table.source).alias("table_name"),
        "column_name",
        "shape",
        share.alias("share"),
    )


def _find_common_labels(df: DataFrame) -> dict[str, tuple[str, ...]]:
    """Map each categorical column to its common labels (at most 1 / `LABEL_SHARE` per column)."""
    row_count = df.count()
    if row_count < MIN_ROWS_TO_LEARN_LABELS:
        return {}
    unpivoted_df = df.select(
        stack_columns(
            {name: F.col(name) for name in _get_string_columns(df)},
            "column_name",
            "value",
        )
    )
    counts_df = (
        unpivoted_df.filter(F.col("value").rlike(r"\A\p{L}{3}"))
        .groupBy("column_name", "value")
        .count()
    )
    categorical_columns_df = (
        counts_df.filter(F.col("count") >= LABEL_SHARE * row_count)
        .groupBy("column_name")
        .agg(F.collect_list("value").alias("labels"), F.sum("count").alias("covered"))
        .filter(
            (F.size("labels") >= FEWEST_LABELS)
            & (F.col("covered") >= LABEL_COVERAGE * row_count)
        )
    )
    return {
        row.column_name: tuple(row.labels) for row in categorical_columns_df.collect()
    }


def _find_anomalous_rows(
    table: Table, df: DataFrame, common_patterns: Mapping[str, Sequence[str]]
) -> DataFrame:
    common_labels = _find_common_labels(df)
    is_anomalous = {
        name: ~parsed(name, shape).isin(patterns)
        for name, patterns in common_patterns.items()
    }
    is_anomalous |= {
        name: ~AllowList(name, values).keeps() for name, values in common_labels.items()
    }
    anomaly_exprs = [
        F.when(condition, name) for name, condition in is_anomalous.items()
    ]
    candidates_df = compute_once(
        df, "odd_columns", F.concat_ws(",", *anomaly_exprs)
    ).filter(F.col("odd_columns") != "")
    anomaly_share = F.size(F.split("odd_columns", ",")) / len(anomaly_exprs)
    return candidates_df.filter(
        reduce(
            operator.or_,
            (is_anomalous[name] for name in common_labels),
            anomaly_share > 0.5,
        )
    ).select(
        F.lit(table.source).alias("table_name"),
        (F.col(table.row_number) if table.row_number else F.lit(None))
        .cast("bigint")
        .alias("source_row"),
        anomaly_share.alias("odd_share"),
        "odd_columns",
        (~table.rules.filter.keeps()).alias("listed_as_junk"),
        F.to_json(F.struct(*df.columns)).alias("raw_row"),
    )


def _compute_detection_metrics(
    raw_dfs: Mapping[Table, DataFrame], flagged_df: DataFrame
) -> DataFrame:
    known_junk_dfs = [
        table.rules.junk_rows(df).select(F.lit(table.source).alias("table_name"))
        for table, df in raw_dfs.items()
    ]
    flagged_count = F.count("listed_as_junk")
    known_junk_count = F.count_if(F.isnull("listed_as_junk"))
    true_positives = F.count_if("listed_as_junk")
    return (
        union_all([flagged_df, *known_junk_dfs])
        .groupBy("table_name")
        .agg(
            flagged_count.alias("flagged_rows"),
            known_junk_count.alias("listed_rows"),
            safe_divide(true_positives, flagged_count).alias("precision"),
            safe_divide(true_positives, known_junk_count).alias("recall"),
        )
    )
