"""Clean a single source table from the export and write it to the warehouse.

Each load also writes `<table>_unreadable`, which lists the unparseable values that were set to null. With `strict`,
any such value fails the load and leaves the target table unchanged. The returned rows include `row_index` so they
can be traced to the source, but that column is not part of the table schema.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import UnreadableValueError, raise_on_violations
from tillhouse.sources.landed import read_table_with_extra_columns
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    DATES,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    Table,
)


def load_table(
    table: Table, raw_df: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Clean raw rows from any source and overwrite `table` with the result."""
    cleaned_df = table.load(raw_df)
    report_name = f"{table.name}_unreadable"
    staged_table, staged_report = warehouse.stage_all(
        {table.name: cleaned_df, report_name: table.rules.unreadable(raw_df)}
    )
    warehouse.commit(staged_report)
    if strict:
        violations_df = warehouse.read(report_name).select("column_name")
        raise_on_violations(
            violations_df,
            UnreadableValueError,
            f"table {report_name} lists unreadable values in",
        )
    warehouse.commit(replace(staged_table, schema=cleaned_df.drop("row_index").schema))
    return warehouse.scan(staged_table)


def load_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load customers into `dim_users`, normalising dates, phone numbers, addresses and country codes."""
    return _load_raw_table(spark, data_dir, USERS, output_dir, strict)


def load_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load payment cards into `dim_card_details`, dropping exact duplicates and adding a Luhn check flag."""
    return _load_raw_table(spark, data_dir, CARDS, output_dir, strict)


def load_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load stores into `dim_store_details`, parsing coordinates and staff counts as numbers."""
    return _load_raw_table(spark, data_dir, STORES, output_dir, strict)


def load_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load products into `dim_products`, with decimal prices, weights in kg, weight classes and availability."""
    return _load_raw_table(spark, data_dir, PRODUCTS, output_dir, strict)


def load_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load every order line into the `orders_table` fact table, dropping customer names and stale columns."""
    return _load_raw_table(spark, data_dir, ORDERS, output_dir, strict)


def load_date_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load sale dates and times into `dim_date_times`, removing exact duplicates and zero padding."""
    return _load_raw_table(spark, data_dir, DATES, output_dir, strict)


def _load_raw_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    return load_table(
        table,
        read_table_with_extra_columns(spark, data_dir, table.source),
        Warehouse(spark, output_dir),
        strict,
    )
