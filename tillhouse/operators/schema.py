"""Idempotent schema changes, implemented as projections.

Parquet tables cannot be altered in place, so a table's final schema is applied before it is written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.errors import ValueTooLongError
from tillhouse.functions.identifiers import parse_uuid
from tillhouse.functions.numbers import MONEY
from tillhouse.functions.text import parse_or_raise
from tillhouse.operators.rows import named

# Type names allowed in table definitions, mapped to Spark types. A VARCHAR's width is inferred from the longest
# value unless it is declared explicitly, as in VARCHAR(255).
SPARK_TYPES = {
    "UUID": "string",
    "FLOAT": "float",
    "VARCHAR": "string",
    "SMALLINT": "smallint",
    "BIGINT": "bigint",
    "DATE": "date",
    "TEXT": "string",
    "MONEY": MONEY,
}

# Column metadata keys used in stored schemas.
WIDTH = "width"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
WIDTH_STATS_SCHEMA = "column_name string, longest int, width int, too_long bigint"


def parse_type(type_name: str) -> tuple[str, int | None]:
    """Parse a type name into its base type and declared width. Raise `ValueError` for an unknown type."""
    varchar_match = re.fullmatch(r"VARCHAR\(([1-9]\d*)\)", type_name)
    if varchar_match:
        return "VARCHAR", int(varchar_match[1])
    if type_name not in SPARK_TYPES:
        raise ValueError(
            f"unknown type {type_name!r}; use VARCHAR(n) or one of {', '.join(SPARK_TYPES)}"
        )
    return type_name, None


def cast_columns(frame: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types in a single projection. A value that cannot be cast fails the job."""
    schema = frame.schema
    return frame.withColumns(
        {
            name: _cast_column(name, schema[name].dataType, parse_type(type_name)[0])
            for name, type_name in types.items()
        }
    )


def measure_widths(frame: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return `column_name`, `longest`, `width` and `too_long` for every VARCHAR column, in a single scan."""
    width_stats = []
    for name, type_name in types.items():
        base_type, declared_width = parse_type(type_name)
        if base_type == "VARCHAR":
            length = F.length(named(name).cast("string"))
            width_stats.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.max(length).alias("longest"),
                    (F.lit(declared_width) if declared_width else F.max(length)).alias(
                        "width"
                    ),
                    (
                        F.count_if(length > declared_width)
                        if declared_width
                        else F.lit(0).cast("bigint")
                    ).alias("too_long"),
                )
            )
    stats_type = ArrayType(StructType.fromDDL(WIDTH_STATS_SCHEMA))
    return frame.agg(F.array(*width_stats).cast(stats_type).alias("measures")).select(
        F.inline("measures")
    )


def schema_with_widths(
    schema: StructType, width_stats: Sequence[Row], strict: bool = False
) -> StructType:
    """Add the widths computed by `measure_widths` to the schema's field metadata.

    Values are never truncated; with `strict`, a value that exceeds its width raises `ValueTooLongError`. A column
    with no declared width and no non-null values gets no width.
    """
    oversized_columns = [row.column_name for row in width_stats if row.too_long]
    if strict and oversized_columns:
        raise ValueTooLongError(
            f"values are longer than the width of {', '.join(oversized_columns)}"
        )
    return with_field_metadata(
        schema,
        {
            row.column_name: {WIDTH: row.width}
            for row in width_stats
            if row.width is not None
        },
    )


def with_field_metadata(schema: StructType, metadata: Mapping[str, dict]) -> StructType:
    """Return a copy of the schema with `metadata` merged into the named fields."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                field.nullable,
                field.metadata | metadata.get(field.name, {}),
            )
            for field in schema
        ]
    )


def add_column_if_absent(frame: DataFrame, name: str, type_name: str) -> DataFrame:
    """Add a null column of the given type, unless the column already exists."""
    base_type, _ = parse_type(type_name)
    return (
        frame
        if name in frame.columns
        else frame.withColumn(name, F.lit(None).cast(SPARK_TYPES[base_type]))
    )


def rename_if_exists(frame: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column if it exists. Raise `ValueError` on a name collision, where Spark would create a duplicate."""
    if old not in frame.columns:
        return frame
    if any(name != old and name.lower() == new.lower() for name in frame.columns):
        raise ValueError(f"cannot rename {old}: the name {new} is taken")
    return frame.withColumnRenamed(old, new)


def text_to_bool(frame: DataFrame, name: str, true_text: str) -> DataFrame:
    """Convert a string column to boolean by comparing it to `true_text`. Non-string columns are left unchanged."""
    if not isinstance(frame.schema[name].dataType, StringType):
        return frame
    return frame.withColumn(name, named(name) == true_text)


def _cast_column(name: str, current_type: DataType, base_type: str) -> Column:
    value = named(name)
    target_type = SPARK_TYPES[base_type]
    if base_type == "UUID":
        return parse_or_raise(parse_uuid, value, name)
    if current_type.simpleString() == target_type:
        return value
    if base_type in ("SMALLINT", "BIGINT") and isinstance(current_type, FractionalType):
        # A cast would truncate. As in SQL databases, round decimals half away from zero and floats half to even.
        value = (
            F.round(value) if isinstance(current_type, DecimalType) else F.bround(value)
        )
    return parse_or_raise(lambda raw: raw.try_cast(target_type), value, name)
