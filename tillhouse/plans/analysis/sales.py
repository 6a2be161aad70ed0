"""Sales analyses by time, location and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.operators.rows import drop_null_keys, all_not_null
from tillhouse.operators.winners import first_per_key
from tillhouse.warehouse.folder import overwrite_parquet_folder
from tillhouse.warehouse.star import (
    StarSchema,
    sales_channel,
    line_amount,
    sale_timestamp,
)
from tillhouse.warehouse.tables import DATES


def export_sales_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join every order line to the five dimensions and write the denormalized `sales_wide` table for reporting tools.

    The output is a plain Parquet directory partitioned by `sale_year`, which is null for undated lines. It contains
    no customer or card identifiers.
    """
    star = StarSchema.of_export(spark, data_dir)
    lines_df = star.lines
    for dimension_df in (
        star.sales(),
        star.users("country_code").withColumnRenamed(
            "country_code", "customer_country"
        ),
        star.card_providers(),
        star.products("category", "product_price"),
        star.stores("store_type", "country_code").withColumnRenamed(
            "country_code", "store_country"
        ),
    ):
        lines_df = star.attach(lines_df, dimension_df, "left")
    wide_df = lines_df.select(
        "row_index",
        "sold_at",
        "store_type",
        "store_country",
        "customer_country",
        "category",
        "card_provider",
        "product_price",
        "product_quantity",
        line_amount().alias("amount"),
    )
    rebalanced_df = wide_df.withColumn("sale_year", F.year("sold_at")).hint(
        "rebalance", "sale_year"
    )
    return overwrite_parquet_folder(
        rebalanced_df, output_dir, "sales_wide", "sale_year"
    ).drop("sale_year")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, distinct customers and sales by year, country and store type, with all subtotals.

    `rolled_up` is the grouping ID, which distinguishes a subtotal from a null value. It is a bitmask of the
    rolled-up columns: 4 for year, 2 for country and 1 for store type.
    """
    star = StarSchema.open(spark, data_dir)
    lines_df = star.attach(
        star.priced(star.dated(star.lines)), star.stores("country_code", "store_type")
    )
    cube_cols = ["year", "country_code", "store_type"]
    # The cube expands each input row into eight, so pre-aggregate the lines per customer.
    per_customer_df = (
        lines_df.withColumn("year", F.year("sold_at"))
        .groupBy(*cube_cols, "user_uuid")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    return (
        per_customer_df.cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("user_uuid").alias("customers"),
            F.sum("amount").alias("total_sales"),
        )
        .select(
            "rolled_up", *cube_cols, "line_count", "customers", as_double("total_sales")
        )
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per category, with year-to-date totals and year-over-year growth."""
    star = StarSchema.open(spark, data_dir)
    monthly_df = (
        star.priced(star.dated(star.lines), "category")
        .groupBy(
            "category",
            F.year("sold_at").alias("year"),
            F.month("sold_at").alias("month"),
        )
        .agg(F.sum("amount").alias("total_sales"))
    )
    total = F.col("total_sales")
    ytd_sales = F.sum(total).over(
        Window.partitionBy("category", "year").orderBy("month")
    )
    prior_year_sales = F.sum(total).over(
        Window.partitionBy("category", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly_df.withColumns(
        {"year_to_date": ytd_sales, "prior_year_sales": prior_year_sales}
    ).select(
        "category",
        "year",
        "month",
        *map(as_double, ("total_sales", "year_to_date", "prior_year_sales")),
        safe_divide(
            100 * (total - F.col("prior_year_sales")), F.col("prior_year_sales")
        ).alias("growth_percent"),
    )


def sales_by_weekday_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total and average of sales by weekday (1 is Monday) and time period of the day."""
    star = StarSchema.open(spark, data_dir)
    timestamps_df = drop_null_keys(star.rows(DATES), "date_uuid").select(
        "date_uuid", sale_timestamp().alias("sold_at"), "time_period"
    )
    sales_df = first_per_key(
        timestamps_df, ["date_uuid"], [F.isnull("sold_at"), "sold_at", "time_period"]
    )
    totals_df = (
        star.priced(star.lines_with("date_uuid"))
        .groupBy("date_uuid")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        totals_df.join(sales_df.filter(all_not_null("sold_at")), "date_uuid")
        .groupBy((F.weekday("sold_at") + 1).alias("weekday"), "time_period")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("amount").cast("double").alias("total_sales"),
            safe_divide(F.sum("amount"), F.count("*")).alias("average_sale"),
        )
    )


def sales_by_card_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by card provider and by whether the card number has a valid check digit."""
    star = StarSchema.open(spark, data_dir)
    per_card_df = (
        star.priced(star.lines)
        .groupBy("card_number")
        .agg(
            F.max("valid_card_number").alias("valid_card_number"),
            F.count("*").alias("lines"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        per_card_df.join(star.card_providers(), "card_number", "left")
        .groupBy("card_provider", "valid_card_number")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("card_number").alias("card_count"),
            F.sum("amount").cast("double").alias("total_sales"),
        )
    )


def shipping_by_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lines, units and kilograms to ship by store country, sales channel and weight class."""
    star = StarSchema.open(spark, data_dir)
    lines_df = star.attach(
        star.lines.filter(F.col("product_quantity") > 0),
        star.products("weight", "weight_class"),
    )
    # No decimal type fits both a weight's full scale and a large sum, so sum integer and fractional parts separately.
    weight_parts = (
        F.floor("weight"),
        F.pmod("weight", F.lit(1)).cast("decimal(19,19)"),
    )
    integer_sum, fractional_sum = (
        F.sum(F.col("product_quantity") * part).cast("double") for part in weight_parts
    )
    return (
        star.attach(lines_df, star.stores("country_code", "store_type"))
        .groupBy("country_code", sales_channel(), "weight_class")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("product_quantity").alias("units"),
            (integer_sum + fractional_sum).alias("total_kg"),
        )
    )


def next_sale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the next sale across all stores and the gap between them in seconds."""
    sort_cols = ["sold_at", "date_uuid"]
    sales_df = (
        OrderedSpans.by_ranges(StarSchema.open(spark, data_dir).sales(), sort_cols)
        .with_next("next", sort_cols)
        .rows
    )
    return sales_df.select(
        "date_uuid",
        "sold_at",
        F.col("next.date_uuid").alias("next_date_uuid"),
        seconds_between(F.col("sold_at"), F.col("next.sold_at")).alias("gap_seconds"),
    )
