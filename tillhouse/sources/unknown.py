"""Handle schema drift: source columns that are not in the declared schema.

Readers collect them per record as an array of name-value pairs, so files with different columns can be read together.
They are pivoted into separate columns only when a table is written.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import named
from tillhouse.session import materialize

UNKNOWN_FIELDS_COLUMN = "unknown_fields"
UNKNOWN_FIELDS_TYPE = "array<struct<name:string,value:string>>"
SOURCE_NAME_KEY = "delivered_as"
# Fields beyond this limit stay in the array, so a corrupt source cannot make a table arbitrarily wide.
MOST_COLUMNS = 200


def field(name: Column, value: Column) -> Column:
    """Build a name-value struct for an array of fields."""
    return F.struct(name.alias("name"), value.alias("value"))


def unknown_fields(names: Column, values: Column, known_names: Iterable[str]) -> Column:
    """Return the non-null fields whose name is not in `known_names`.

    Only the first occurrence of a duplicate name is considered. Extra values with no name are dropped.
    """

    def is_unknown(entry: Column, index: Column) -> Column:
        is_first = F.array_position(names, entry["name"]) == index + 1
        return (
            entry["value"].isNotNull()
            & ~entry["name"].isin(list(known_names))
            & is_first
        )

    return F.filter(F.zip_with(names, values, field), is_unknown)


def extract_unknown_fields(text: Column, known_names: Iterable[str]) -> Column:
    """Return the `unknown_fields` of a JSON object."""
    wrapped_map = F.array(F.from_json(text, "map<string,string>"))
    return F.transform(
        wrapped_map,
        lambda parsed: unknown_fields(
            F.map_keys(parsed), F.map_values(parsed), known_names
        ),
    )[0]


def pivot_unknown_fields(
    records: DataFrame, reserved_names: Collection[str] = ()
) -> DataFrame:
    """Pivot `UNKNOWN_FIELDS_COLUMN` into string columns, which are null for records that lack the field.

    A name gets a numeric suffix if it is blank or collides case-insensitively with an existing, reserved or more
    frequent name. The original source name is always kept in the column metadata.
    """
    records = materialize(records)
    name_counts = (
        records.select(F.inline(UNKNOWN_FIELDS_COLUMN))
        .groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
    )
    names = [row["name"] for row in name_counts.take(MOST_COLUMNS + 1)]
    used_names = {name.lower() for name in ("", *records.columns, *reserved_names)}
    columns = [named(name) for name in records.columns if name != UNKNOWN_FIELDS_COLUMN]
    for name in names[:MOST_COLUMNS]:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        index = (F.array_position(F.col(UNKNOWN_FIELDS_COLUMN)["name"], name) - 1).cast(
            "int"
        )
        columns.append(
            F.get(UNKNOWN_FIELDS_COLUMN, index)["value"].alias(
                unique_name, metadata={SOURCE_NAME_KEY: name}
            )
        )
    if names[MOST_COLUMNS:]:
        columns.append(
            F.filter(
                UNKNOWN_FIELDS_COLUMN,
                lambda entry: ~entry["name"].isin(names[:MOST_COLUMNS]),
            ).alias(UNKNOWN_FIELDS_COLUMN)
        )
    return records.select(columns)


def collect_unknown_fields(table: DataFrame) -> Column:
    """Reverse `pivot_unknown_fields`: collect each row's non-null unknown values under their source names."""
    pivoted_columns = [
        column for column in table.schema if SOURCE_NAME_KEY in column.metadata
    ]
    fields = F.array(
        *(
            field(F.lit(column.metadata[SOURCE_NAME_KEY]), named(column.name))
            for column in pivoted_columns
        )
    )
    overflow_fields = [F.coalesce(UNKNOWN_FIELDS_COLUMN, F.array())] * (
        UNKNOWN_FIELDS_COLUMN in table.columns
    )
    return F.filter(
        F.concat(fields.cast(UNKNOWN_FIELDS_TYPE), *overflow_fields),
        lambda entry: entry["value"].isNotNull(),
    )
