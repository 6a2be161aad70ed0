"""Preview the rows and columns each step keeps, and the full output of each cleaning function. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import integer_passes_luhn
from tillhouse.functions.numbers import as_double
from tillhouse.operators.rows import insert_column, update_where
from tillhouse.sources.landed import read_table
from tillhouse.warehouse import cleaning
from tillhouse.warehouse.rules import PRODUCT_RULES, USER_RULES, parsed


def orders_without_stale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines without the customer names and stale columns that the fact table drops."""
    return read_table(spark, data_dir, "legacy_orders").drop(
        *cleaning.STALE_ORDER_COLUMNS
    )


def orders_with_card_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines with a Luhn check flag inserted after the card number."""
    is_valid_card = parsed("card_number", integer_passes_luhn)
    return insert_column(
        orders_without_stale_columns(spark, data_dir),
        "valid_card_number",
        is_valid_card,
        after="card_number",
    )


def valid_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers that pass the deny list filter, including those with a null country."""
    return USER_RULES.real_rows(read_table(spark, data_dir, "legacy_users"))


def valid_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products whose category is on the allow list."""
    return PRODUCT_RULES.real_rows(read_table(spark, data_dir, "product_details"))


def non_empty_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with at least one non-null value besides `row_index`."""
    products_df = read_table(spark, data_dir, "product_details")
    return products_df.dropna(
        how="all", subset=[name for name in products_df.columns if name != "row_index"]
    )


def multipack_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with a multipack weight such as `12 x 100g`, whether or not it can be parsed."""
    return read_table(spark, data_dir, "product_details").filter(
        F.col("weight").rlike(r"\d *x *\d")
    )


def distinct_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sale dates with exact duplicates removed."""
    return read_table(spark, data_dir, "date_details").distinct()


def sellable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effective availability: products without a parseable price add no sales, so are marked unavailable."""
    products_df = cleaned_products(spark, data_dir).select(
        "row_index", "product_code", "product_price", "still_available"
    )
    return update_where(
        products_df, "still_available", F.isnull("product_price"), F.lit(False)
    )


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers."""
    return cleaning.clean_users(read_table(spark, data_dir, "legacy_users"))


def cleaned_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cards."""
    return cleaning.clean_cards(read_table(spark, data_dir, "card_details"))


def cleaned_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned stores, with coordinates at full precision."""
    return cleaning.clean_stores(read_table(spark, data_dir, "store_details"))


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products, with weights at full precision."""
    products_df = cleaning.clean_products(
        read_table(spark, data_dir, "product_details")
    )
    return products_df.withColumn("weight", as_double("weight"))


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines."""
    return cleaning.clean_orders(read_table(spark, data_dir, "legacy_orders"))


def cleaned_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sale dates, with day, month and year still numeric."""
    return cleaning.clean_dates(read_table(spark, data_dir, "date_details"))
