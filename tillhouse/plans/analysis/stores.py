"""Store performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.operators.rows import all_not_null
from tillhouse.plans.reports.business import store_totals
from tillhouse.warehouse.star import StarSchema


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales per employee and rank the stores by that metric within each country."""
    star = StarSchema.open(spark, data_dir)
    stores_df = (
        star.stores("country_code", "staff_numbers")
        .join(store_totals(star), "store_code", "left")
        .withColumn("total_sales", F.zeroifnull("total_sales"))
    )
    total_sales = F.col("total_sales")
    staff_count = F.col("staff_numbers")
    # Floating-point error could break a true tie. This decimal has scale 14, enough to separate any unequal ratios.
    sales_per_employee = F.try_divide(total_sales.cast("decimal(30,8)"), staff_count)
    rank = F.rank().over(
        Window.partitionBy("country_code").orderBy(sales_per_employee.desc_nulls_last())
    )
    return stores_df.withColumn("country_rank", F.when(staff_count > 0, rank)).select(
        "store_code",
        "country_code",
        "staff_numbers",
        as_double("total_sales"),
        safe_divide(total_sales, staff_count).alias("sales_per_head"),
        "country_rank",
    )


def store_trailing_sales(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute daily sales per store, with a rolling total and trading-day count over the last `days` calendar days."""
    star = StarSchema.open(spark, data_dir)
    daily_df = (
        star.priced(star.dated(star.lines.filter(all_not_null("store_code"))))
        .groupBy("store_code", F.col("sold_at").cast("date").alias("sold_on"))
        .agg(F.sum("amount").alias("amount"))
    )
    trailing_window = (
        Window.partitionBy("store_code")
        .orderBy(F.unix_date("sold_on"))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.select(
        "store_code",
        "sold_on",
        F.col("amount").cast("double").alias("total_sales"),
        F.sum("amount").over(trailing_window).cast("double").alias("trailing_sales"),
        F.count("*").over(trailing_window).cast("int").alias("trading_days"),
    )


def time_between_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum gap between a store's consecutive sales, by the year the gap started.

    The web portal alone may account for a third of all sales. To avoid skew, sales are pre-aggregated per second
    and partitioned by month, so a window partition has at most one row per second of the month. The exact median
    is also cheap: it needs one counter per distinct gap, and fewer than 8,000 distinct gaps fit into a year.
    """
    star = StarSchema.open(spark, data_dir)
    sales_df = (
        star.lines_with("store_code", "date_uuid")
        .select("store_code", "date_uuid")
        .distinct()
    )
    per_second_df = (
        sales_df.join(star.sales(), "date_uuid")
        .groupBy("store_code", "sold_at")
        .agg(F.count("*").alias("sales"))
    )
    month = F.trunc(F.col("sold_at").cast("date"), "month")
    with_next_df = (
        OrderedSpans.by_prefix(per_second_df, month, ["sold_at"], ["store_code"])
        .with_next("next", ["sold_at"])
        .rows
    )

    seconds_to_next = seconds_between(F.col("sold_at"), F.col("next.sold_at"))
    next_sale_gap = F.struct(seconds_to_next.alias("gap"), F.lit(1).alias("times"))
    same_second_gaps = F.struct(
        F.lit(0).alias("gap"), (F.col("sales") - 1).alias("times")
    )
    gap, frequency = F.col("gap"), F.col("times")
    return (
        with_next_df.select(
            "store_code",
            F.year("sold_at").alias("year"),
            F.inline(F.array(next_sale_gap, same_second_gaps)),
        )
        .filter(gap.isNotNull() & (frequency > 0))
        .groupBy("store_code", "year")
        .agg(
            F.sum(frequency).alias("gap_count"),
            safe_divide(F.sum(gap), F.sum(frequency)).alias("mean_seconds"),
            F.percentile(gap, 0.5, frequency).alias("median_seconds"),
            F.max(gap).alias("longest_seconds"),
        )
    )
