"""Streaming jobs that incrementally update sales aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start
from tillhouse.functions.numbers import as_double
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import all_not_null
from tillhouse.plans.incremental.decisions import decide, stands
from tillhouse.sources.landed import stream_table
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    process_new_lines,
    cache_dimension_view,
    run_stream,
    stage_incremental_totals,
)
from tillhouse.warehouse.rules import ORDER_RULES
from tillhouse.warehouse.star import sales_channel, line_amount
from tillhouse.warehouse.store import Snapshot, Warehouse


def stream_sales_by_channel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `daily_channel_sales`: order line counts and units sold per day and channel (web or offline)."""
    warehouse = Warehouse(spark, output_dir)
    table_name = "daily_channel_sales"
    get_stores = cache_dimension_view(
        spark, data_dir, lambda star: star.stores("store_type")
    )

    def aggregate_batch(lines_df: DataFrame) -> list[Snapshot]:
        totals_df = (
            skew_join(
                lines_df.filter(all_not_null("sold_at")),
                get_stores(),
                "store_code",
                spread_by="message_id",
            )
            .groupBy(F.col("sold_at").cast("date").alias("sold_on"), sales_channel())
            .agg(
                F.count("date_uuid").alias("number_of_sales"),
                F.sum("product_quantity").alias("product_quantity_count"),
            )
        )
        return [
            stage_incremental_totals(
                warehouse, table_name, totals_df, ["sold_on", "location"]
            )
        ]

    process_new_lines(data_dir, warehouse, table_name, aggregate_batch, pace)
    return warehouse.read(table_name)


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    grace_hours: int = 24,
) -> DataFrame:
    """Maintain `hourly_sales`: sales totals per category and clock hour.

    A line enqueued more than `grace_hours` after its sale counts only towards `late_count` and is appended to
    `hourly_sales_late_lines`. Lateness depends on the line's own timestamps, not on processing time.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "hourly_sales"
    is_late = F.col("received_at") > F.col("sold_at") + F.make_dt_interval(
        hours=F.lit(grace_hours)
    )
    get_products = cache_dimension_view(
        spark, data_dir, lambda star: star.products("category", "product_price")
    )

    def aggregate_batch(lines_df: DataFrame) -> list[Snapshot]:
        valid_df = lines_df.filter(all_not_null("sold_at", "product_quantity"))
        priced_df = skew_join(
            valid_df,
            get_products().filter(all_not_null("product_price")),
            "product_code",
            spread_by="message_id",
        )
        totals_df = priced_df.groupBy(
            hour_start(F.col("sold_at")).alias("hour_start"), "category"
        ).agg(
            F.count_if(~is_late).alias("line_count"),
            F.sum(F.when(~is_late, line_amount()).otherwise(0)).alias("total_sales"),
            F.count_if(is_late).alias("late_count"),
        )
        return [
            stage_incremental_totals(
                warehouse, table_name, totals_df, ["hour_start", "category"]
            ),
            warehouse.stage_append(
                f"{table_name}_late_lines", priced_df.filter(is_late)
            ),
        ]

    process_new_lines(data_dir, warehouse, table_name, aggregate_batch, pace)
    return warehouse.read(table_name).withColumn(
        "total_sales", as_double("total_sales")
    )


def stream_net_store_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `net_store_sales` as order lines are added, amended and cancelled.

    Each line's effective message is stored with the amount it contributed, so exactly that amount is retracted when
    the message is superseded, even if the price has since changed.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "net_store_sales"
    message_columns = ["message_id", "received_at", "kind", "row_index", "store_code"]
    get_prices = cache_dimension_view(
        spark, data_dir, lambda star: star.products("product_price")
    )

    def apply_changes(messages_df: DataFrame) -> list[Snapshot]:
        priced_df = skew_join(
            ORDER_RULES.read(messages_df),
            get_prices(),
            "product_code",
            "left",
            spread_by="message_id",
        )
        amounts_df = priced_df.select(
            *message_columns, F.zeroifnull(line_amount()).alias("amount")
        )
        merge_result = decide(amounts_df, warehouse, f"{table_name}_decisions")
        deltas_df = _build_signed_deltas(merge_result.made, sign=1).union(
            _build_signed_deltas(merge_result.overruled, sign=-1)
        )
        return [
            merge_result.snapshot,
            stage_incremental_totals(warehouse, table_name, deltas_df, ["store_code"]),
        ]

    run_stream(
        stream_table(spark, data_dir, "order_feed", pace.files_per_batch),
        warehouse,
        table_name,
        apply_changes,
        pace,
    )
    return (
        warehouse.read(table_name)
        .filter(F.col("line_count") > 0)
        .withColumn("total_sales", as_double("total_sales"))
    )


def _build_signed_deltas(messages_df: DataFrame, sign: int) -> DataFrame:
    return messages_df.filter(stands()).select(
        "store_code",
        F.lit(sign).alias("line_count"),
        (sign * F.col("amount")).alias("total_sales"),
    )
