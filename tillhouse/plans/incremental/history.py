"""Track price and store history (SCD Type 2), which a full reload would overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import as_of_join, collapse_runs
from tillhouse.operators.rows import all_not_null, union_all
from tillhouse.operators.winners import last_per_key
from tillhouse.plans.incremental.decisions import NEW
from tillhouse.session import materialize
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.deliveries import parse_product_records, extract_store_records
from tillhouse.warehouse.rules import ORDER_RULES, PRODUCT_RULES, STORE_RULES
from tillhouse.warehouse.star import StarSchema, line_amount
from tillhouse.warehouse.store import Warehouse


def extract_price_changes(objects: DataFrame) -> DataFrame:
    """Return the valid prices in the product files, deduplicated by `product_code` and `modified_at`."""
    records = PRODUCT_RULES.read(parse_product_records(objects)).filter(
        all_not_null("product_code", "product_price")
    )
    dedup_keys = ["product_code", "modified_at"]
    order_by = ["object_id", "row_index", "product_price"]
    return last_per_key(
        records.select(*dedup_keys, *order_by), dedup_keys, order_by
    ).select(*dedup_keys, "product_price")


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's prices and their validity intervals to `product_price_history`.

    The price in the export has no known start time, so its `valid_from` is null.
    """
    initial_prices = (
        StarSchema.of_export(spark, data_dir)
        .products("product_price")
        .filter(all_not_null("product_price"))
    )
    prices = union_all(
        [
            initial_prices,
            extract_price_changes(read_table(spark, data_dir, "bucket_objects")),
        ]
    )
    history = collapse_runs(
        prices, key="product_code", order=["modified_at"], state=["product_price"]
    )
    return Warehouse(spark, output_dir).replace(
        "product_price_history", history.drop("times_seen")
    )


def price_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each new order line as of its sale time, falling back to the price in the export."""
    messages = read_table(spark, data_dir, "order_feed").filter(F.col("kind") == NEW)
    lines = ORDER_RULES.read(
        messages.select(
            "message_id", "product_code", "sold_at", "product_quantity"
        ).distinct()
    )
    price_changes = extract_price_changes(
        read_table(spark, data_dir, "bucket_objects")
    ).withColumnRenamed("modified_at", "sold_at")
    lines = as_of_join(
        lines,
        price_changes,
        key="product_code",
        time="sold_at",
        event_id="message_id",
        name="change",
    )

    export_prices = StarSchema.of_export(spark, data_dir).products("product_price")
    return (
        skew_join(
            lines,
            export_prices,
            "product_code",
            "left",
            spread_by="message_id",
            keys_like=messages,
        )
        .withColumn(
            "product_price", F.coalesce("change.product_price", "product_price")
        )
        .withColumns({"price_since": F.col("change.sold_at"), "amount": line_amount()})
        .select("message_id", "product_price", "price_since", "amount")
    )


def store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each store's code, type and staff count across API crawls to `store_history`."""
    arrival_order = ["fetched_at", "response_id"]
    records = STORE_RULES.read(
        extract_store_records(
            read_table(spark, data_dir, "store_api_log"), *arrival_order
        )
    )
    tracked_columns = ["store_code", "store_type", "staff_numbers"]
    # Ordering scans its input twice, so materialize it to parse the responses only once.
    parsed = materialize(
        records.select("store_number", *arrival_order, *tracked_columns)
    )
    history = collapse_runs(
        parsed, key="store_number", order=arrival_order, state=tracked_columns
    )
    return Warehouse(spark, output_dir).replace("store_history", history)
