"""Cleaning functions that transform the six raw tables into their warehouse schemas.

Invalid rows are dropped. Unparseable values become null and their rows are kept. Unknown columns pass through,
as do duplicate and null keys, which are handled when the star schema is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import integer_passes_luhn, passes_luhn
from tillhouse.functions.weights import weight_class
from tillhouse.operators.rows import insert_column
from tillhouse.operators.schema import (
    add_column_if_absent,
    rename_if_exists,
    text_to_bool,
)
from tillhouse.warehouse.rules import (
    CARD_RULES,
    DATE_RULES,
    ORDER_RULES,
    PRODUCT_RULES,
    STORE_RULES,
    USER_RULES,
    parsed,
)

# Marks an available product in the catalogue. The misspelling matches the source data.
AVAILABLE_MARKER = "Still_avaliable"

# Unreliable copies of the customer's name, a stale row number and an empty column.
STALE_ORDER_COLUMNS = ("first_name", "last_name", "level_0", "column_1")

# Maps raw date column names to their names in the date dimension.
DATE_COLUMN_NAMES = {
    "sale_time": "timestamp",
    "sale_month": "month",
    "sale_year": "year",
    "sale_day": "day",
}


def clean_users(raw: DataFrame) -> DataFrame:
    """Return customers with parsed dates, single-line addresses, corrected country codes and UK phones in national format."""
    return USER_RULES.read(raw)


def clean_cards(raw: DataFrame) -> DataFrame:
    """Clean cards and drop exact duplicates. Many fail the Luhn check, so those are flagged rather than dropped."""
    cards_df = CARD_RULES.read(raw.distinct())
    return insert_column(
        cards_df,
        "valid_card_number",
        parsed("card_number", passes_luhn),
        after="card_number",
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """Return stores with numeric coordinates and staff counts. Drops `lat`, which only invalid rows populate."""
    return STORE_RULES.read(raw).drop("lat")


def clean_products(raw: DataFrame) -> DataFrame:
    """Return products with exact prices, weights in kilograms, an availability flag and a delivery weight class."""
    return migrate_product_schema(PRODUCT_RULES.read(raw))


def migrate_product_schema(products_df: DataFrame) -> DataFrame:
    """Derive `weight_class` and convert `removed` to the boolean `still_available`. The migration is idempotent."""
    return (
        products_df.transform(add_column_if_absent, "weight_class", "VARCHAR(14)")
        .withColumn("weight_class", weight_class(F.col("weight")))
        .transform(rename_if_exists, "removed", "still_available")
        .transform(text_to_bool, "still_available", AVAILABLE_MARKER)
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Clean order lines, dropping stale columns and adding a Luhn check flag. No rows are removed."""
    is_valid_card = parsed("card_number", integer_passes_luhn)
    lines_df = insert_column(
        raw.drop(*STALE_ORDER_COLUMNS),
        "valid_card_number",
        is_valid_card,
        after="card_number",
    )
    return ORDER_RULES.read(lines_df)


def clean_dates(raw: DataFrame) -> DataFrame:
    """Return sale dates with exact duplicates removed and numeric day, month and year."""
    return read_dates(raw.distinct())


def read_dates(raw: DataFrame) -> DataFrame:
    """Clean dates like `clean_dates` but skip the deduplication shuffle, for jobs that already group by sale."""
    return DATE_RULES.read(raw).withColumnsRenamed(DATE_COLUMN_NAMES)
