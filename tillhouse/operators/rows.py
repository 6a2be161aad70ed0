"""Row filters and column manipulation helpers."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.text import matches_fully


@dataclass(frozen=True)
class AllowList:
    """Filter that keeps rows whose column value is in `values`. Rows with a null value are dropped."""

    column: str
    values: tuple[str, ...]

    def keeps(self) -> Column:
        """Return the filter predicate. It is never null, so negating it selects exactly the rejected rows."""
        value = F.col(self.column)
        return value.isNotNull() & value.isin(*self.values)


@dataclass(frozen=True)
class DenyList:
    """Filter that drops rows whose column value is in `values` or matches `pattern`. Null values are kept."""

    column: str
    values: tuple[str, ...]
    pattern: str | None = None

    def keeps(self) -> Column:
        """Return the filter predicate. It is never null, so negating it selects exactly the rejected rows."""
        value = F.col(self.column)
        is_denied = value.isin(list(self.values))
        if self.pattern:
            is_denied |= matches_fully(value, self.pattern)
        return value.isNull() | ~is_denied


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike `dropna`, it is pushed down to the scan and can be used to optimize joins.
    """
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def insert_column(df: DataFrame, name: str, value: Column, *, after: str) -> DataFrame:
    """Insert a computed column immediately after an existing column."""
    if name in df.columns:
        raise ValueError(f"column {name} exists already")
    columns = [named(column) for column in df.columns]
    columns.insert(df.columns.index(after) + 1, value.alias(name))
    return df.select(columns)


def update_where(
    df: DataFrame, name: str, condition: Column, value: Column
) -> DataFrame:
    """Set a column to `value` in the rows that match `condition`."""
    return df.withColumn(name, F.when(condition, value).otherwise(named(name)))


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every filter that is pushed toward the scan.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column, without parsing each key a second time for the filter."""
    for key in keys:
        df = compute_once(df, key, F.col(key))
    return df.where(all_not_null(*keys))


def stack_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator that unpivots `columns` into (label, value) rows, to process them in a single scan."""
    stack_args = [
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, with its types and metadata. Missing columns are filled with null."""
    columns_by_name = {name: named(name) for name in df.columns}
    return df.select(
        *(
            columns_by_name.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)
