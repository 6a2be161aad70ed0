"""Row validation and column parsing rules for the six source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date, parse_time
from tillhouse.functions.identifiers import card_from_integer, parse_card, parse_uuid
from tillhouse.functions.numbers import (
    parse_digits,
    parse_number,
    parse_price,
    parse_quantity,
    parse_staff,
    parse_whole,
)
from tillhouse.functions.phones import parse_phone
from tillhouse.functions.text import Parser, flatten_lines, replace_values
from tillhouse.functions.weights import parse_weight
from tillhouse.operators.rows import AllowList, DenyList, stack_columns

# Allowed values defined by the business. Rows with any other value are invalid.
CARD_PROVIDERS = (
    "American Express",
    "Diners Club / Carte Blanche",
    "Discover",
    "JCB 15 digit",
    "JCB 16 digit",
    "Maestro",
    "Mastercard",
    "VISA 13 digit",
    "VISA 16 digit",
    "VISA 19 digit",
)
CATEGORIES = (
    "diy",
    "food-and-drink",
    "health-and-beauty",
    "homeware",
    "pets",
    "sports-and-leisure",
    "toys-and-games",
)
TIME_PERIODS = ("Morning", "Midday", "Evening", "Late_Hours")

# For sources without an allow list, invalid rows are identified by their placeholder values.
PLACEHOLDER_VALUES = ("NULL",)
PLACEHOLDER_PATTERN = "[A-Z0-9]{10}"

# Known typos in the source data, mapped to the correct values.
COUNTRY_CORRECTIONS = {"GGB": "GB"}
CONTINENT_CORRECTIONS = {"eeEurope": "Europe", "eeAmerica": "America"}


@cache
def parsed(column: str, parser: Parser) -> Column:
    """Apply a parser to the named column. Cached because some expressions take hundreds of JVM calls to build."""
    return parser(F.col(column))


@dataclass(frozen=True, eq=False)
class SourceRules:
    """Cleaning rules for one raw table.

    Attributes:
        filter: separates valid rows from invalid ones. If None, all rows are valid.
        required: columns that are parsed, with parse failures reported.
        optional: columns that are parsed without reporting failures.
        checked: columns that keep their raw text, with parse failures reported.
    """

    source: str
    filter: AllowList | DenyList | None
    required: Mapping[str, Parser]
    optional: Mapping[str, Parser] = field(default_factory=dict)
    checked: Mapping[str, Parser] = field(default_factory=dict)

    def real_rows(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows, unchanged."""
        return raw.filter(self.filter.keeps()) if self.filter else raw

    def junk_rows(self, raw: DataFrame) -> DataFrame:
        """Return the invalid rows that `real_rows` filters out, unchanged."""
        return raw.filter(~self.filter.keeps()) if self.filter else raw.limit(0)

    def value(self, column: str) -> Column:
        """Return the parsed column if it is required or optional, otherwise the raw column."""
        parser = self.required.get(column) or self.optional.get(column)
        return parsed(column, parser) if parser else F.col(column)

    def convert(self, raw: DataFrame) -> DataFrame:
        """Parse the required and optional columns present in the DataFrame. Unparseable values become null."""
        columns_to_parse = {*self.required, *self.optional}
        return raw.withColumns(
            {name: self.value(name) for name in raw.columns if name in columns_to_parse}
        )

    def read(self, raw: DataFrame) -> DataFrame:
        """Filter to valid rows and parse their columns."""
        return self.convert(self.real_rows(raw))

    def unreadable(self, raw: DataFrame) -> DataFrame:
        """Count the unparseable values in valid rows, returning `column_name`, `raw_value` and `row_count`."""
        parse_failures = {
            name: F.when(parsed(name, parser).isNull(), F.col(name).cast("string"))
            for name, parser in {**self.required, **self.checked}.items()
        }
        return (
            self.real_rows(raw)
            .select(stack_columns(parse_failures, "column_name", "raw_value"))
            .filter(F.col("raw_value").isNotNull())
            .groupBy("column_name", "raw_value")
            .agg(F.count("*").alias("row_count"))
        )


def correct_country(code: Column) -> Column:
    """Correct known typos in a country code."""
    return replace_values(code, COUNTRY_CORRECTIONS)


def correct_continent(name: Column) -> Column:
    """Correct known typos in a continent name."""
    return replace_values(name, CONTINENT_CORRECTIONS)


ORDER_RULES = SourceRules(
    "legacy_orders",
    filter=None,
    required={
        "date_uuid": parse_uuid,
        "user_uuid": parse_uuid,
        "card_number": card_from_integer,
        "product_quantity": parse_quantity,
    },
)
USER_RULES = SourceRules(
    "legacy_users",
    DenyList("country_code", PLACEHOLDER_VALUES, PLACEHOLDER_PATTERN),
    required={
        "date_of_birth": parse_date,
        "join_date": parse_date,
        "user_uuid": parse_uuid,
    },
    optional={
        "address": flatten_lines,
        "country_code": correct_country,
        "phone_number": parse_phone,
    },
)
CARD_RULES = SourceRules(
    "card_details",
    AllowList("card_provider", CARD_PROVIDERS),
    required={"card_number": parse_card, "date_payment_confirmed": parse_date},
)
STORE_RULES = SourceRules(
    "store_details",
    DenyList("lat", PLACEHOLDER_VALUES, PLACEHOLDER_PATTERN),
    required={"staff_numbers": parse_staff, "opening_date": parse_date},
    optional={
        "address": flatten_lines,
        "longitude": parse_number,
        "latitude": parse_number,
        "continent": correct_continent,
    },
)
PRODUCT_RULES = SourceRules(
    "product_details",
    AllowList("category", CATEGORIES),
    required={
        "product_price": parse_price,
        "weight": parse_weight,
        "ean": parse_digits,
        "date_added": parse_date,
        "uuid": parse_uuid,
    },
)
DATE_RULES = SourceRules(
    "date_details",
    AllowList("time_period", TIME_PERIODS),
    required={
        "sale_month": parse_whole,
        "sale_year": parse_whole,
        "sale_day": parse_whole,
        "date_uuid": parse_uuid,
    },
    checked={"sale_time": parse_time},
)
