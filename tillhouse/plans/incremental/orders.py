"""Apply the order feed to stored tables. The export is read on the first run only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, sparse_join
from tillhouse.operators.rows import all_not_null, union_all
from tillhouse.plans.incremental.changes import resolve_line_changes
from tillhouse.plans.incremental.decisions import stands
from tillhouse.plans.incremental.update import update_table
from tillhouse.session import materialize
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.star import StarSchema, line_amount
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import (
    ORDERS,
    delivered_table_name,
    quarantine_table_name,
)

MONTH_KEYS = ["year", "month"]
MONTH_MEASURES = ["export_lines", "export_sales", "line_count", "total_sales"]
MONTHS = "monthly_sales"
ENTRIES = "monthly_sales_entries"
PRICES = "monthly_sales_prices"


def merge_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the fact table, and return all lines with their `origin`.

    Only changed lines are written. If `output_dir` contains a published star schema, its fact and quarantine tables
    are updated and its reports reflect the change; changes too large to broadcast are then compacted into the table
    immediately. Otherwise the job maintains the standalone table `current_orders`.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = update_table(
        warehouse,
        data_dir,
        ORDERS,
        "current_orders",
        lambda: StarSchema.of_export(spark, data_dir).lines,
    )
    lines = warehouse.read(table_name)
    lines = lines.unionByName(
        warehouse.read_like(quarantine_table_name(table_name), lines).drop("reason")
    )
    feed_keys = warehouse.read(delivered_table_name(table_name)).select(
        "row_index", F.lit("feed").alias("origin")
    )
    return sparse_join(lines, feed_keys, ["row_index"], "left").fillna(
        {"origin": "export"}
    )


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh `monthly_sales`, and compare each month with its total in the export.

    The first run stores the prices and each line's month and amount. After that, totals are updated by deltas: a
    changed line is subtracted from its old month and added to its new one, and only the affected months are written.
    """
    warehouse = Warehouse(spark, output_dir)
    if MONTHS not in warehouse:
        _write_export_baseline(StarSchema.of_export(spark, data_dir), warehouse)

    line_changes, _, state_snapshot = resolve_line_changes(
        read_table(spark, data_dir, "order_feed"), warehouse, ENTRIES
    )
    upserts = ORDERS.rules.read(line_changes.filter(stands()))
    changed_keys = line_changes.select("row_index")
    new_entries = materialize(
        _select_monthly_amounts(
            skew_join(
                upserts, warehouse.read(PRICES), "product_code", spread_by="row_index"
            )
        )
    )
    old_entries = warehouse.read(ENTRIES, changed_keys).join(
        changed_keys, "row_index", "left_semi"
    )
    deltas = materialize(
        _aggregate_monthly_totals(new_entries, sign=1).union(
            _aggregate_monthly_totals(old_entries, sign=-1)
        )
    )
    updated_months = (
        union_all(
            [warehouse.read(MONTHS).join(deltas, MONTH_KEYS, "left_semi"), deltas]
        )
        .groupBy(MONTH_KEYS)
        .agg(
            *(F.zeroifnull(F.sum(measure)).alias(measure) for measure in MONTH_MEASURES)
        )
    )
    warehouse.commit(
        state_snapshot,
        warehouse.stage_changes(
            ENTRIES,
            ["row_index"],
            new_entries,
            changed_keys.join(new_entries, "row_index", "left_anti"),
        ),
        warehouse.stage_changes(MONTHS, MONTH_KEYS, updated_months),
    )

    sales_before = F.col("export_sales")
    sales_after = F.col("total_sales")
    non_empty_months = warehouse.read(MONTHS).filter(
        (F.col("export_lines") > 0) | (F.col("line_count") > 0)
    )
    return non_empty_months.select(
        *MONTH_KEYS,
        sales_before.cast("double").alias("sales_before"),
        sales_after.cast("double").alias("sales_after"),
        (sales_before != sales_after).alias("changed"),
    )


def _write_export_baseline(star: StarSchema, warehouse: Warehouse) -> None:
    prices_snapshot = warehouse.stage(PRICES, star.products("product_price"))
    entries_snapshot = warehouse.stage(
        ENTRIES,
        _select_monthly_amounts(
            star.attach(star.dated(star.lines), warehouse.scan(prices_snapshot))
        ),
    )
    baseline_columns = {
        "export_lines": F.col("line_count"),
        "export_sales": F.col("total_sales"),
    }
    monthly_totals = _aggregate_monthly_totals(
        warehouse.scan(entries_snapshot), sign=1
    ).withColumns(baseline_columns)
    warehouse.commit(
        prices_snapshot, entries_snapshot, warehouse.stage(MONTHS, monthly_totals)
    )


def _select_monthly_amounts(lines: DataFrame) -> DataFrame:
    """Return the year, month and amount of each line, dropping lines with a null sale time or amount."""
    month_columns = (F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
    return lines.select(
        "row_index", *month_columns, line_amount().alias("amount")
    ).filter(all_not_null("year", "amount"))


def _aggregate_monthly_totals(entries: DataFrame, sign: int) -> DataFrame:
    signed_sales = F.sum("amount") if sign > 0 else -F.sum("amount")
    return entries.groupBy(MONTH_KEYS).agg(
        (sign * F.count("*")).alias("line_count"),
        signed_sales.cast("decimal(38,2)").alias("total_sales"),
    )
