"""Streaming job that updates the product catalogue as product files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.incremental.changes import LATEST_PRODUCT_RULE, RECORD_ORDER
from tillhouse.sources.landed import stream_table
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream
from tillhouse.warehouse.cleaning import clean_products
from tillhouse.warehouse.deliveries import (
    parse_product_records,
    rejected_product_records,
)
from tillhouse.warehouse.store import Snapshot, Warehouse


def stream_product_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each product's latest price and availability into `live_products`.

    A late-arriving older file does not overwrite newer data. Records with the wrong number of fields are appended
    to `live_products_rejected`.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "live_products"
    rejected_table_name = "live_products_rejected"

    def upsert_batch(objects_df: DataFrame) -> list[Snapshot]:
        products_df = clean_products(parse_product_records(objects_df))
        updates_df = products_df.select(
            "product_code", "product_price", "still_available", *RECORD_ORDER
        )
        rejected_df = rejected_product_records(objects_df)
        reported_ids_df = (
            warehouse.read_like(rejected_table_name, rejected_df)
            .select("object_id")
            .distinct()
        )
        return [
            LATEST_PRODUCT_RULE.decide(updates_df, warehouse, table_name).snapshot,
            warehouse.stage_append(
                rejected_table_name,
                rejected_df.join(reported_ids_df, "object_id", "left_anti"),
            ),
        ]

    run_stream(
        stream_table(spark, data_dir, "bucket_objects", pace.files_per_batch),
        warehouse,
        table_name,
        upsert_batch,
        pace,
    )
    return warehouse.read(table_name).drop("row_index")
