"""Preview raw values alongside a single rule's output. Junk rows are included because rules must handle them too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.identifiers import parse_card, passes_luhn
from tillhouse.functions.numbers import as_double, parse_number, parse_price
from tillhouse.functions.phones import (
    UK_PHONE_PATTERN,
    UK_PHONE_REPLACEMENTS,
    parse_phone,
)
from tillhouse.functions.text import Parser, null_unless_match, apply_regex_replacements
from tillhouse.functions.weights import parse_weight, weight_class
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.deliveries import extract_store_records
from tillhouse.warehouse.rules import correct_country, parsed
from tillhouse.warehouse.star import StarSchema, sale_timestamp
from tillhouse.warehouse.tables import DATES


def preview_rule(df: DataFrame, column: str, rule: Parser) -> DataFrame:
    """Return each distinct `raw_value` in a column with its `row_count` and the `value` produced by the rule."""
    value_counts_df = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts_df.withColumn("value", rule(F.col("raw_value")))


def country_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the corrections applied to customer country codes."""
    return preview_rule(
        read_table(spark, data_dir, "legacy_users"), "country_code", correct_country
    )


def accepted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview phone number validation: trimmed values that match the UK pattern are kept and the rest become null."""
    users_df = read_table(spark, data_dir, "legacy_users")
    return preview_rule(
        users_df,
        "phone_number",
        lambda text: null_unless_match(F.trim(text), UK_PHONE_PATTERN),
    )


def rewritten_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the regex replacements on every phone number, including those that fail validation."""
    return preview_rule(
        read_table(spark, data_dir, "legacy_users"),
        "phone_number",
        lambda text: apply_regex_replacements(text, UK_PHONE_REPLACEMENTS),
    )


def normalised_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview phone numbers in the normalised form stored in the warehouse."""
    return preview_rule(
        read_table(spark, data_dir, "legacy_users"), "phone_number", parse_phone
    )


def birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview dates of birth parsed from their various source formats."""
    return preview_rule(
        read_table(spark, data_dir, "legacy_users"), "date_of_birth", parse_date
    )


def longitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview longitudes from the store API parsed as numbers. Non-numeric values become null."""
    return preview_rule(
        extract_store_records(read_table(spark, data_dir, "store_api_log")),
        "longitude",
        parse_number,
    )


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product prices parsed as exact decimals."""
    return preview_rule(
        read_table(spark, data_dir, "product_details"), "product_price", parse_price
    )


def kilograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product weights converted to kilograms."""
    return _preview_weights(spark, data_dir).withColumn("value", as_double("value"))


def weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product weights mapped to delivery weight classes."""
    return _preview_weights(spark, data_dir).withColumn(
        "value", weight_class(F.col("value"))
    )


def card_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsed card numbers and whether each passes the Luhn check."""
    card_numbers_df = preview_rule(
        read_table(spark, data_dir, "card_details"), "card_number", parse_card
    )
    return card_numbers_df.withColumn("valid_card_number", parsed("value", passes_luhn))


def sale_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid date rows with a `sold_at` timestamp built from their date and time parts."""
    return (
        StarSchema.of_export(spark, data_dir)
        .rows(DATES)
        .withColumn("sold_at", sale_timestamp())
    )


def _preview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rule(
        read_table(spark, data_dir, "product_details"), "weight", parse_weight
    )
