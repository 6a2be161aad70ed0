"""Preview individual schema changes and key checks on the tables they apply to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import parse_uuid
from tillhouse.functions.numbers import parse_whole
from tillhouse.functions.text import parse_or_raise
from tillhouse.operators.keys import find_primary_key_violations, find_orphan_keys
from tillhouse.operators.schema import (
    add_column_if_absent,
    cast_columns,
    measure_widths,
    rename_if_exists,
    schema_with_widths,
    text_to_bool,
)
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.cleaning import AVAILABLE_MARKER
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.tables import DATES, ORDERS, PRODUCTS, USERS


def numeric_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date dimension's day, month and year back to integers. Any non-numeric value fails the job."""
    dates_df = DATES.load(read_table(spark, data_dir, DATES.source))
    return dates_df.withColumns(
        {
            part: parse_or_raise(parse_whole, F.col(part), part)
            for part in ("day", "month", "year")
        }
    )


def widened_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order line quantities to BIGINT, the type used to sum them."""
    lines_df = StarSchema.of_export(spark, data_dir).lines.select(
        "row_index", "product_quantity"
    )
    return cast_columns(lines_df, {"product_quantity": "BIGINT"})


def normalised_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with a parseable sale ID, in both raw (`written`) and canonical UUID form."""
    lines_df = read_table(spark, data_dir, ORDERS.source)
    raw_ids_df = lines_df.select(
        "row_index", F.col("date_uuid").alias("written"), "date_uuid"
    )
    return cast_columns(
        raw_ids_df.filter(parse_uuid(F.col("written")).isNotNull()),
        {"date_uuid": "UUID"},
    )


def downcast_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's double-precision `kilograms` alongside the stored single-precision `weight`."""
    products_df = StarSchema.of_export(spark, data_dir).rows(PRODUCTS)
    weights_df = products_df.select(
        "row_index", F.col("weight").cast("double").alias("kilograms"), "weight"
    )
    return cast_columns(weights_df, {"weight": "FLOAT"})


def names_with_width_limits(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return customer names with their declared widths recorded in the schema. With `strict`, longer names raise."""
    column_types = {name: USERS.types[name] for name in ("first_name", "last_name")}
    names_df = cast_columns(
        StarSchema.of_export(spark, data_dir)
        .rows(USERS)
        .select("row_index", *column_types),
        column_types,
    )
    return names_df.to(
        schema_with_widths(
            names_df.schema, measure_widths(names_df, column_types).collect(), strict
        )
    )


def order_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the widths required by the fact table's string columns."""
    return measure_widths(StarSchema.of_export(spark, data_dir).lines, ORDERS.types)


def products_with_null_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with a null `weight_class` column added if it is missing."""
    return add_column_if_absent(
        read_table(spark, data_dir, PRODUCTS.source), "weight_class", "VARCHAR(14)"
    )


def products_with_renamed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with the misleadingly named `removed` column renamed to `still_available`."""
    return rename_if_exists(
        read_table(spark, data_dir, PRODUCTS.source), "removed", "still_available"
    )


def products_with_boolean_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products with `still_available` converted from string to boolean."""
    return text_to_bool(
        products_with_renamed_availability(spark, data_dir),
        "still_available",
        AVAILABLE_MARKER,
    )


def user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer IDs, with the first row index of each."""
    users_df = StarSchema.of_export(spark, data_dir).rows(USERS)
    return find_primary_key_violations(
        users_df, USERS.key, F.min("row_index").alias("first_row_index")
    )


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line product codes missing from the product dimension, with the units left unpriced as a result."""
    star = StarSchema.of_export(spark, data_dir)
    return find_orphan_keys(
        star.lines,
        star.rows(PRODUCTS),
        PRODUCTS.key,
        F.sum("product_quantity").alias("units"),
    )
