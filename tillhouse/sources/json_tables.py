"""Parse tabular JSON files, each stored as a row with a `body` column.

A table is either record-oriented, `[{column: value}]`, or column-oriented, `{column: {label: value}}`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import (
    is_json,
    starts_with_bracket,
    build_struct_type,
)
from tillhouse.operators.rows import compute_once
from tillhouse.operators.sizes import repartition_if_small
from tillhouse.sources.unknown import (
    UNKNOWN_FIELDS_TYPE,
    UNKNOWN_FIELDS_COLUMN,
    field,
    extract_unknown_fields,
)


def parse_json_records(
    files: DataFrame, json_keys: Mapping[str, str], unknown: bool = False
) -> DataFrame:
    """Return one row per record in either layout, along with the file's metadata columns.

    `json_keys` maps each output string column to its JSON key. Missing keys become null, and a body in any other
    layout yields no records. If `unknown` is set, unmapped keys are collected in `UNKNOWN_FIELDS_COLUMN`.
    """
    names = list(json_keys.values())
    body = F.col("body")
    record = F.col("_record")
    parsed_columns = F.when(
        starts_with_bracket(body, "{"),
        F.from_json(body, build_struct_type(names, "map<string,string>")),
    )
    array_records = _parse_array_records(body, names)
    records_by_label = _parse_columnar_records(F.col("_columns"), names)
    if unknown:
        json_keys = {**json_keys, UNKNOWN_FIELDS_COLUMN: UNKNOWN_FIELDS_COLUMN}
        extra_fields = F.transform(
            F.from_json(body, "array<string>"),
            lambda text: extract_unknown_fields(text, names),
        )
        array_records = F.zip_with(array_records, extra_fields, _with_unknown_fields)
        records_by_label = F.map_zip_with(
            records_by_label,
            _collect_unknown_by_label(body, names),
            lambda _, row, fields: _with_unknown_fields(row, fields),
        )
    records = F.when(starts_with_bracket(body, "["), array_records).otherwise(
        F.map_values(records_by_label)
    )
    metadata_columns = [name for name in files.columns if name != "body"]
    return (
        compute_once(repartition_if_small(files), "_columns", parsed_columns)
        .select(
            *metadata_columns,
            F.explode(F.when(is_json(body), records)).alias("_record"),
        )
        .filter(record.isNotNull())
        .select(
            *metadata_columns,
            *(record[key].alias(column) for column, key in json_keys.items()),
        )
    )


def find_invalid_json(files: DataFrame) -> DataFrame:
    """Return the files whose body is null or not a single valid JSON value, without the `body` column."""
    flagged_df = compute_once(
        repartition_if_small(files), "_valid", is_json(F.col("body"))
    )
    return flagged_df.filter(~F.col("_valid")).drop("body", "_valid")


def _parse_array_records(body: Column, names: Sequence[str]) -> Column:
    """Parse an array of objects. A non-object element fails the direct parse; the variant fallback makes it null."""
    schema = f"array<{build_struct_type(names)}>"
    return F.coalesce(
        F.from_json(body, schema), F.from_json(body, "array<variant>").try_cast(schema)
    )


def _parse_columnar_records(document: Column, names: Sequence[str]) -> Column:
    """Align the columns of one document on their row labels.

    `map_zip_with` hashes the labels; looking each one up in a Spark map would take quadratic time.
    """
    empty_map = F.create_map().cast("map<string,string>")
    columns = [F.coalesce(document[name], empty_map) for name in names]
    rows = F.transform_values(
        columns[0], lambda _, cell: F.struct(cell.alias(names[0]))
    )
    for index, column in enumerate(columns[1:], start=1):
        rows = _zip_column(rows, names[:index], column, names[index])
    return rows


def _collect_unknown_by_label(body: Column, names: Sequence[str]) -> Column:
    """Map each row label to its non-null cells from columns that are not in `names`."""

    def merge_column(acc: Column, column: Column) -> Column:
        def append_cell(_: Column, fields: Column, cell: Column) -> Column:
            new_fields = F.when(cell.isNotNull(), F.array(field(column["name"], cell)))
            return F.coalesce(F.concat(fields, new_fields), fields, new_fields)

        return F.coalesce(
            F.map_zip_with(
                acc, F.from_json(column["value"], "map<string,string>"), append_cell
            ),
            acc,
        )

    empty_map = F.create_map().cast(f"map<string,{UNKNOWN_FIELDS_TYPE}>")
    return F.coalesce(
        F.aggregate(extract_unknown_fields(body, names), empty_map, merge_column),
        empty_map,
    )


def _with_unknown_fields(record: Column, fields: Column) -> Column:
    return record.withField(UNKNOWN_FIELDS_COLUMN, fields)


def _zip_column(
    rows: Column, existing_names: Sequence[str], cells: Column, name: str
) -> Column:
    return F.map_zip_with(
        rows,
        cells,
        lambda _, row, cell: F.struct(
            *(row[key].alias(key) for key in existing_names), cell.alias(name)
        ),
    )
