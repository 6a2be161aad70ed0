"""Parse many small CSV files, each stored as a row with a `body` column and each with its own header.

Spark's CSV reader applies one header to all files. This module splits each file with native expressions and
maps its fields to columns using that file's header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import compute_once
from tillhouse.operators.sizes import repartition_if_small
from tillhouse.sources.unknown import UNKNOWN_FIELDS_COLUMN, unknown_fields

NULL_MARKERS = ("", "NULL", "N/A")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"


def parse_csv_records(
    files: DataFrame,
    headers: Mapping[str, str],
    null_marks: Sequence[str] = NULL_MARKERS,
    unknown: bool = False,
) -> DataFrame:
    """Return one row per record whose field count matches its header, along with the file's metadata columns.

    `headers` maps each output string column to its header name. Columns missing from a file and values in
    `null_marks` become null. If `unknown` is set, unmapped fields are collected in `UNKNOWN_FIELDS_COLUMN`.
    """

    def parse_value(field: Column) -> Column:
        return F.when(~_unquote(field).isin(list(null_marks)), _unquote(field))

    valid_df = _split_records(files, headers).filter(
        F.size("fields") == F.col("header_size")
    )
    columns = [
        parse_value(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(headers)
    ]
    if unknown:
        columns.append(
            unknown_fields(
                F.col("header"), F.transform("fields", parse_value), headers.values()
            ).alias(UNKNOWN_FIELDS_COLUMN)
        )
    return valid_df.select(*_get_metadata_columns(files), *columns)


def find_malformed_csv_records(files: DataFrame) -> DataFrame:
    """Return records with the wrong field count, with `record_no`, `header_size`, `field_count` and `record`."""
    malformed_df = _split_records(files, {}).filter(
        F.size("fields") != F.col("header_size")
    )
    return malformed_df.select(
        *_get_metadata_columns(files),
        (F.col("position") + 1).alias("record_no"),
        "header_size",
        F.size("fields").alias("field_count"),
        "record",
    )


def _split_records(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return one row per data record, with its still-quoted `fields` and the indexes of `headers` in `places`."""
    lines = F.array_remove(F.regexp_extract_all("body", F.lit(RECORD_PATTERN)), "")
    header = F.transform(_split_fields(F.get("lines", 0)), _unquote)
    header_indexes = F.array(
        *(F.array_position("header", name) - 1 for name in headers.values())
    )
    data_rows = F.posexplode(F.slice("lines", 2, F.size("lines"))).alias(
        "position", "record"
    )
    records = (
        files.withColumn("lines", lines)
        .withColumn("header", header)
        .withColumns(
            {
                "header_size": F.size("header"),
                "places": header_indexes.cast("array<int>"),
            }
        )
        .select(
            *_get_metadata_columns(files), "header", "header_size", "places", data_rows
        )
    )
    return compute_once(
        repartition_if_small(records), "fields", _split_fields(F.col("record"))
    )


def _split_fields(record: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _get_metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]
