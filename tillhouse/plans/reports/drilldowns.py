"""Drill-down queries for investigating the figures in the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import fractional_seconds_between
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.plans.reports.business import monthly_totals, sale_totals, store_totals
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.star import StarSchema, sales_channel, line_amount
from tillhouse.warehouse.tables import USERS


def lines_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with a known store, enriched with the store's type and country."""
    star = StarSchema.of_export(spark, data_dir)
    lines_df = star.attach(star.lines, star.stores("store_type", "country_code"))
    return lines_df.select(
        "row_index", "store_code", "store_type", "country_code", "product_quantity"
    )


def line_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales channel (web or offline) of each order line with a known store."""
    return lines_with_stores(spark, data_dir).select(
        "row_index", "store_type", sales_channel()
    )


def channel_units_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and units sold by country and channel."""
    grouped = lines_with_stores(spark, data_dir).groupBy(
        "country_code", sales_channel()
    )
    return grouped.agg(
        F.count("*").alias("line_count"), F.sum("product_quantity").alias("units")
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales amount of each order line with a known product."""
    star = StarSchema.of_export(spark, data_dir)
    lines_df = star.attach(star.lines, star.products("product_price"))
    return lines_df.select(
        "row_index", "product_quantity", "product_price", line_amount().alias("amount")
    )


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines included in every report: those with a known amount, timestamp and store."""
    star = StarSchema.of_export(spark, data_dir)
    lines_df = star.attach(
        star.priced(star.dated(star.lines), "category"), star.stores("store_type")
    )
    return lines_df.select("row_index", "sold_at", "store_type", "category", "amount")


def peak_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose total equals the highest monthly total of any year, not only their own."""
    monthly_df = monthly_totals(StarSchema.open(spark, data_dir))
    yearly_max_df = monthly_df.groupBy("year").agg(
        F.max("total_sales").alias("total_sales")
    )
    return monthly_df.join(yearly_max_df, "total_sales", "left_semi").select(
        as_double("total_sales"), "year", "month"
    )


def months_vs_yearly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's sales alongside the highest monthly total of that year."""
    yearly_max = F.max("total_sales").over(Window.partitionBy("year"))
    monthly_df = monthly_totals(StarSchema.open(spark, data_dir)).withColumn(
        "best_sales", yearly_max
    )
    return monthly_df.select(
        "year", "month", as_double("total_sales"), as_double("best_sales")
    )


def months_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose sales exceed the monthly average for their year."""
    monthly_df = monthly_totals(StarSchema.open(spark, data_dir))
    yearly_df = monthly_df.groupBy("year").agg(
        F.sum("total_sales").alias("year_sales"), F.count("total_sales").alias("months")
    )
    extrapolated_sales = F.col("total_sales") * F.col("months").cast("tinyint")
    above_avg_df = monthly_df.join(yearly_df, "year").filter(
        extrapolated_sales > F.col("year_sales")
    )
    return above_avg_df.select("year", "month", as_double("total_sales"))


def store_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store code's percentage of total sales, including unknown and null codes."""
    totals_df = store_totals(StarSchema.open(spark, data_dir))
    share = safe_divide(
        100 * F.col("total_sales"), totals_df.agg(F.sum("total_sales")).scalar()
    )
    return totals_df.select("store_code", share.alias("percentage_total"))


def units_by_store_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold by store and product."""
    lines_df = StarSchema.open(spark, data_dir).lines
    return lines_df.groupBy("store_code", "product_code").agg(
        F.sum("product_quantity").alias("units")
    )


def net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store and product pairs with more units returned than sold."""
    return units_by_store_and_product(spark, data_dir).filter(F.col("units") < 0)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals over the fact table for reconciliation with the source system."""
    return StarSchema.open(spark, data_dir).lines.agg(
        F.count("*").alias("line_count"),
        F.sum("product_quantity").alias("units"),
        F.max("product_quantity").alias("largest_quantity"),
    )


def reachable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer records per country that have a phone number after cleaning."""
    users_df = StarSchema.open(spark, data_dir).rows(USERS)
    return users_df.groupBy("country_code").agg(
        F.count("phone_number").alias("with_phone")
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sorted by descending price, with null prices first."""
    products_df = StarSchema.open(spark, data_dir).products("category", "product_price")
    return products_df.orderBy(F.desc_nulls_first("product_price"), "product_code")


def largest_sales(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the individual sales with the highest amounts."""
    sales_df = (
        sale_totals(StarSchema.open(spark, data_dir))
        .orderBy(F.desc_nulls_last("amount"), "date_uuid")
        .limit(limit)
    )
    return sales_df.select("date_uuid", "sold_at", as_double("amount"))


def consecutive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the timestamp of the next sale across all stores."""
    ordered_spans = OrderedSpans.by_ranges(
        StarSchema.open(spark, data_dir).sales(), ["sold_at", "date_uuid"]
    )
    sales_df = ordered_spans.with_next("next", ["sold_at"]).rows
    return sales_df.select(
        "date_uuid", "sold_at", F.col("next.sold_at").alias("next_sold_at")
    )


def monthly_time_between_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time to the next sale for each month, in seconds."""
    gap_seconds = fractional_seconds_between(F.col("sold_at"), F.col("next_sold_at"))
    sales_df = consecutive_sales(spark, data_dir)
    by_month = sales_df.groupBy(
        F.year("sold_at").alias("year"), F.month("sold_at").alias("month")
    )
    return by_month.agg(F.avg(gap_seconds).alias("mean_seconds"))


def message_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's latency from till to queue in seconds. Clock skew at the till can make it negative."""
    messages_df = (
        read_table(spark, data_dir, "order_feed")
        .select("message_id", "sold_at", "received_at")
        .distinct()
    )
    return messages_df.withColumn(
        "delay_seconds",
        fractional_seconds_between(F.col("sold_at"), F.col("received_at")),
    )
