"""Validation and parsing of JSON string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

END_SENTINEL = "end of document"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Return whether the string is exactly one valid JSON value. The result is never null.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the string
    is parsed as the first element of an array, with a sentinel as the second.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(F.lit(END_SENTINEL)))


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Return whether the first non-whitespace character is `bracket`: `{` for an object or `[` for an array."""
    return text.rlike(rf"\A\s*\{bracket}")


def build_struct_type(field_names: Iterable[str], field_type: str = "string") -> str:
    """Build the Spark DDL struct type for a JSON object with the given fields."""
    return "struct<" + ",".join(f"`{name}`:{field_type}" for name in field_names) + ">"


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields as strings. Return null unless the input is exactly one valid JSON object."""
    return F.when(
        starts_with_bracket(text, "{") & is_json(text),
        F.from_json(text, build_struct_type(field_names)),
    )
