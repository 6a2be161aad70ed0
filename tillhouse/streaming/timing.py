"""Event-time streaming jobs in which late-arriving order lines can revise earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import fractional_seconds_between, seconds_between
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import all_not_null, union_all
from tillhouse.plans.incremental.decisions import DedupRule
from tillhouse.session import materialize
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    process_new_lines,
    read_new_line_messages,
    run_stream,
)
from tillhouse.warehouse.rules import ORDER_RULES
from tillhouse.warehouse.store import Snapshot, Warehouse

EARLIEST_LINE_RULE = DedupRule(["store_code", "date_uuid"], ["sold_at"], lowest=True)


def stream_time_between_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `store_pace`: each store's sale count, first and last sale times, and mean time between sales.

    A sale takes the timestamp of its earliest line, so a late-arriving line can move it earlier. `store_pace_sales`
    has one row per sale, and each batch writes only new or updated sales. A store's gaps sum to its last sale time
    minus its first, so its sales are rescanned only if the last sale's timestamp changes.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "store_pace"

    def update_store_metrics(lines_df: DataFrame) -> list[Snapshot]:
        upserted_df, superseded_df, sales_snapshot = EARLIEST_LINE_RULE.decide(
            lines_df, warehouse, f"{table_name}_sales"
        )
        partial_dfs = [
            _build_sale_deltas(upserted_df, 1),
            superseded_df.select("store_code", F.lit(-1).alias("sale_count")),
        ]
        if table_name in warehouse:
            existing_df = warehouse.read(table_name)
            latest_superseded_df = superseded_df.groupBy("store_code").agg(
                F.max("sold_at").alias("last_sale")
            )
            stale_df = materialize(
                existing_df.join(
                    latest_superseded_df, ["store_code", "last_sale"], "left_semi"
                ).drop("last_sale")
            )
            partial_dfs += [
                existing_df.join(stale_df, "store_code", "left_anti"),
                stale_df,
            ]
            if not stale_df.isEmpty():
                stale_keys_df = stale_df.select("store_code")
                partial_dfs.append(
                    _build_sale_deltas(
                        skew_join(
                            warehouse.scan(sales_snapshot, stale_keys_df),
                            stale_keys_df,
                            "store_code",
                        ),
                        0,
                    )
                )
        return [
            sales_snapshot,
            warehouse.stage(
                table_name, _aggregate_store_metrics(union_all(partial_dfs))
            ),
        ]

    stream_df = ORDER_RULES.read(read_new_line_messages(spark, data_dir, pace)).select(
        *EARLIEST_LINE_RULE.key, "sold_at"
    )
    run_stream(
        stream_df.filter(all_not_null("sold_at")),
        warehouse,
        table_name,
        update_store_metrics,
        pace,
    )
    return warehouse.read(table_name)


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize order lines into `customer_visits`, starting a new visit after a gap of more than `gap_minutes`.

    A late-arriving line can extend an existing visit or merge two visits. Each batch writes only the changed visits.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "customer_visits"
    session_gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def upsert_visits(lines_df: DataFrame) -> list[Snapshot]:
        partial_visits_df = materialize(
            build_partial_visits(
                lines_df.filter(all_not_null("user_uuid", "sold_at")), gap_minutes
            )
        )
        if table_name not in warehouse:
            return [
                warehouse.stage(
                    table_name, merge_visits(partial_visits_df, gap_minutes)
                )
            ]

        bounds_df = partial_visits_df.groupBy("user_uuid").agg(
            (F.min("visit_start") - session_gap).alias("since"),
            (F.max("visit_end") + session_gap).alias("until"),
        )
        (lower_bound,) = bounds_df.agg(F.min("since").cast("string")).first()
        existing_df = warehouse.read(table_name, partial_visits_df.select("user_uuid"))
        recent_df = existing_df.filter(
            F.col("visit_end") >= F.lit(lower_bound).cast("timestamp_ntz")
        )
        overlaps_bounds = (F.col("visit_end") >= F.col("since")) & (
            F.col("visit_start") <= F.col("until")
        )
        affected_df = materialize(
            recent_df.join(bounds_df, "user_uuid")
            .filter(overlaps_bounds)
            .select(partial_visits_df.columns)
        )

        key_columns = ["user_uuid", "visit_start"]
        visits_df = merge_visits(affected_df.union(partial_visits_df), gap_minutes)
        return [
            warehouse.stage_changes(
                table_name,
                key_columns,
                visits_df,
                removed=affected_df.join(visits_df, key_columns, "left_anti"),
            )
        ]

    process_new_lines(data_dir, warehouse, table_name, upsert_visits, pace)
    return warehouse.read(table_name)


def build_partial_visits(lines_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each customer's order lines into tumbling windows of `gap_minutes`.

    Lines in the same window always belong to the same visit. The result has at most one row per customer and
    window, regardless of the number of lines.
    """
    offset_seconds = seconds_between(
        F.lit("2000-01-01").cast("timestamp_ntz"), F.col("sold_at")
    )
    grouped_lines = lines_df.groupBy(
        "user_uuid", F.floor(offset_seconds / (60 * gap_minutes)).alias("slot")
    )
    return grouped_lines.agg(
        F.min("sold_at").alias("visit_start"),
        F.max("sold_at").alias("visit_end"),
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("product_quantity")).alias("units"),
    ).drop("slot")


def merge_visits(visits_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's partial or complete visits that overlap or are at most `gap_minutes` apart."""
    user_window = Window.partitionBy("user_uuid").orderBy("visit_start")
    previous_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("visit_start") > previous_max_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        visits_df.withColumn("after_pause", is_new_visit)
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_uuid", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
        .drop("visit")
    )


def _build_sale_deltas(sales_df: DataFrame, count_delta: int) -> DataFrame:
    timestamp_columns = [
        F.col("sold_at").alias(name) for name in ("first_sale", "last_sale")
    ]
    return sales_df.select(
        "store_code", F.lit(count_delta).alias("sale_count"), *timestamp_columns
    )


def _aggregate_store_metrics(partials_df: DataFrame) -> DataFrame:
    sale_count = F.sum("sale_count")
    first_sale = F.min("first_sale")
    last_sale = F.max("last_sale")
    return partials_df.groupBy("store_code").agg(
        sale_count.alias("sale_count"),
        first_sale.alias("first_sale"),
        last_sale.alias("last_sale"),
        safe_divide(
            fractional_seconds_between(first_sale, last_sale), sale_count - 1
        ).alias("mean_gap_seconds"),
    )
