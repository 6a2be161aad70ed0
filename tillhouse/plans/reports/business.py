"""The ten standard business reports, built on the star schema.

`data_dir` may be a published warehouse or a landed export. Sales are summed as exact decimals and cast to
double only for output. Null totals always sort as the largest value, and ties are broken by the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.warehouse.star import StarSchema, sales_channel, line_amount


def stores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores in each country. The web portal counts as one store."""
    return _count_stores_by(StarSchema.open(spark, data_dir), "country_code")


def top_localities(spark: SparkSession, data_dir: str, limit: int = 7) -> DataFrame:
    """Return the localities with the most stores."""
    return _count_stores_by(StarSchema.open(spark, data_dir), "locality").limit(limit)


def top_sales_months(spark: SparkSession, data_dir: str, limit: int = 6) -> DataFrame:
    """Return the calendar months with the highest sales, summed across all years."""
    return (
        monthly_totals(StarSchema.open(spark, data_dir))
        .groupBy("month")
        .agg(F.sum("total_sales").alias("total_sales"))
        .orderBy(F.desc_nulls_first("total_sales"), "month")
        .limit(limit)
        .select(as_double("total_sales"), "month")
    )


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and units sold for the web and offline channels."""
    star = StarSchema.open(spark, data_dir)
    per_store_df = star.lines.groupBy("store_code").agg(
        F.count("date_uuid").alias("sales"), F.sum("product_quantity").alias("units")
    )
    return (
        per_store_df.join(star.stores("store_type"), "store_code")
        .groupBy(sales_channel())
        .agg(
            F.sum("sales").alias("number_of_sales"),
            F.sum("units").alias("product_quantity_count"),
        )
        .select("number_of_sales", "product_quantity_count", "location")
        .orderBy(F.desc("location"))
    )


def sales_share_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store type's sales and percentage of total sales.

    Sales with no matching store count only towards the denominator, so the percentages may sum to less than 100.
    """
    star = StarSchema.open(spark, data_dir)
    stores_df = star.stores("store_type").withColumn("has_store", F.lit(True))
    per_type_df = (
        store_totals(star)
        .join(stores_df, "store_code", "left")
        .groupBy("has_store", "store_type")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    # An unpartitioned window is safe here because there is only one row per store type.
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return (
        per_type_df.withColumn(
            "percentage_total", safe_divide(100 * F.col("total_sales"), grand_total)
        )
        .filter("has_store")
        .select("store_type", as_double("total_sales"), "percentage_total")
        .orderBy(F.desc_nulls_first("percentage_total"), F.asc_nulls_last("store_type"))
    )


def top_year_months(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the (year, month) pairs with the highest sales."""
    return _select_top_months(monthly_totals(StarSchema.open(spark, data_dir)), limit)


def best_month_per_year(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the month with the highest sales in each year, including ties."""
    yearly_max = F.max("total_sales").over(Window.partitionBy("year"))
    monthly_df = monthly_totals(StarSchema.open(spark, data_dir)).withColumn(
        "best", yearly_max
    )
    return _select_top_months(
        monthly_df.filter(F.col("total_sales") == F.col("best")), limit
    )


def staff_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff headcount for each country."""
    return (
        StarSchema.open(spark, data_dir)
        .stores("country_code", "staff_numbers")
        .groupBy("country_code")
        .agg(F.sum("staff_numbers").alias("total_staff_numbers"))
        .select("total_staff_numbers", "country_code")
        .orderBy(
            F.desc_nulls_first("total_staff_numbers"), F.asc_nulls_last("country_code")
        )
    )


def country_store_type_sales(
    spark: SparkSession, data_dir: str, country: str = "DE"
) -> DataFrame:
    """Return total sales by store type for one country, in ascending order."""
    star = StarSchema.open(spark, data_dir)
    stores_df = star.stores("store_type", "country_code").filter(
        F.col("country_code") == country
    )
    lines_df = star.attach(
        star.attach(star.lines, stores_df), star.products("product_price")
    )
    return (
        lines_df.groupBy("store_type", "country_code")
        .agg(F.sum(line_amount()).alias("total_sales"))
        .orderBy(F.asc_nulls_last("total_sales"), F.asc_nulls_last("store_type"))
        .select(as_double("total_sales"), "store_type", "country_code")
    )


def avg_time_between_sales(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the years with the longest mean time between consecutive sales, in seconds.

    A year's gaps sum to the interval from its first sale to the first sale after that year, which avoids
    sorting the sales. The last sale in the dataset has no gap.
    """
    yearly_df = (
        StarSchema.open(spark, data_dir)
        .sales()
        .groupBy(F.year("sold_at").alias("year"))
        .agg(
            F.min("sold_at").alias("first"),
            F.max("sold_at").alias("last"),
            F.count("*").alias("sales"),
        )
    )
    first_sold_at = F.col("first")
    sale_count = F.col("sales")
    # An unpartitioned window is safe here because there is only one row per year.
    next_first_sold_at = F.lead("first").over(Window.orderBy("year"))
    mean_gap = F.coalesce(
        safe_divide(seconds_between(first_sold_at, next_first_sold_at), sale_count),
        safe_divide(seconds_between(first_sold_at, F.col("last")), sale_count - 1),
    )
    return (
        yearly_df.select("year", mean_gap.alias("actual_time_taken"))
        .orderBy(F.desc_nulls_first("actual_time_taken"), "year")
        .limit(limit)
    )


def sale_totals(star: StarSchema) -> DataFrame:
    """Return `sold_at` and `amount` for each sale that has a timestamp and a known product.

    There are nearly as many sales as order lines. Aggregating by sale first leaves both sides of the join
    co-partitioned with one row per key, so the join needs no extra shuffle and cannot be skewed.
    """
    lines_df = star.attach(star.lines_with("date_uuid"), star.products("product_price"))
    return (
        lines_df.groupBy("date_uuid")
        .agg(F.sum(line_amount()).alias("amount"))
        .join(star.sales(), "date_uuid")
    )


def monthly_totals(star: StarSchema) -> DataFrame:
    """Return `total_sales` as an exact decimal for each `year` and `month`."""
    by_month = sale_totals(star.packed()).groupBy(
        F.year("sold_at").alias("year"), F.month("sold_at").alias("month")
    )
    return by_month.agg(F.sum("amount").alias("total_sales"))


def store_totals(star: StarSchema) -> DataFrame:
    """Return decimal `total_sales` per `store_code` for lines with a known product, including unknown store codes."""
    lines_df = star.attach(star.lines, star.products("product_price"))
    return lines_df.groupBy("store_code").agg(F.sum(line_amount()).alias("total_sales"))


def _count_stores_by(star: StarSchema, group_col: str) -> DataFrame:
    counts_df = (
        star.stores(group_col)
        .groupBy(group_col)
        .agg(F.count("*").alias("total_no_stores"))
    )
    return counts_df.orderBy(F.desc("total_no_stores"), F.asc_nulls_last(group_col))


def _select_top_months(monthly_df: DataFrame, limit: int) -> DataFrame:
    top_df = monthly_df.orderBy(
        F.desc_nulls_first("total_sales"), "year", "month"
    ).limit(limit)
    return top_df.select(as_double("total_sales"), "year", "month")
