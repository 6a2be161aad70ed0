"""Merge one type of delivery into its dimension table.

If `output_dir` contains a published star schema, it is updated and its reports reflect the change. Otherwise each
job maintains a standalone `current_...` table, initialized from the export on the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.schema import cast_columns
from tillhouse.plans.incremental.changes import build_card_dedup_rule
from tillhouse.plans.incremental.update import update_table
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.deliveries import CARD_COLUMNS
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    DATES,
    PRODUCTS,
    delivered_table_name,
    inserted_keys_table_name,
)

PRODUCT_COLUMNS = (
    "product_name",
    "product_price",
    "weight",
    "category",
    "still_available",
)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product files into the product dimension. The latest record per code replaces the whole row.

    `change_type` is relative to the export: `kept`, `updated` or `inserted`.
    """

    def load_export() -> DataFrame:
        return cast_columns(
            StarSchema.of_export(spark, data_dir).products(*PRODUCT_COLUMNS),
            {"weight": "FLOAT"},
        )

    def read_changed_codes(state_table: str, change_type: str) -> DataFrame:
        return warehouse.read(state_table).select(
            "product_code", F.lit(change_type).alias(change_type)
        )

    warehouse = Warehouse(spark, output_dir)
    table_name = update_table(
        warehouse, data_dir, PRODUCTS, "current_products", load_export
    )
    products = warehouse.read(table_name).select("product_code", *PRODUCT_COLUMNS)
    return (
        products.join(
            read_changed_codes(delivered_table_name(table_name), "updated"),
            "product_code",
            "left",
        )
        .join(
            read_changed_codes(inserted_keys_table_name(table_name), "inserted"),
            "product_code",
            "left",
        )
        .select(
            *products.columns,
            F.coalesce("inserted", "updated", F.lit("kept")).alias("change_type"),
        )
    )


def upsert_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the card documents into the card dimension, keeping the most recently confirmed record per number."""

    def load_export() -> DataFrame:
        cards = CARDS.rules.read(read_table(spark, data_dir, CARDS.source))
        return (
            build_card_dedup_rule()
            .winners(cards.withColumn("origin", F.lit("export")))
            .drop("origin")
        )

    warehouse = Warehouse(spark, output_dir)
    table_name = update_table(warehouse, data_dir, CARDS, "current_cards", load_export)
    origins = warehouse.read(delivered_table_name(table_name)).select(
        "card_number", "origin"
    )
    return (
        warehouse.read(table_name)
        .select(*CARD_COLUMNS)
        .join(origins, "card_number", "left")
        .fillna({"origin": "export"})
    )


def append_date_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the delivered dates of new sales to the date dimension, and return all rows appended so far.

    Existing rows are never updated, so no file is rewritten. Appended rows include their source file's `object_id`.
    """

    def load_export() -> DataFrame:
        return DATES.load(read_table(spark, data_dir, DATES.source))

    warehouse = Warehouse(spark, output_dir)
    return warehouse.read(
        inserted_keys_table_name(
            update_table(warehouse, data_dir, DATES, "current_date_times", load_export)
        )
    )
