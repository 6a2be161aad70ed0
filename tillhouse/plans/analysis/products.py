"""Product performance and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.operators.rows import all_not_null
from tillhouse.session import materialize
from tillhouse.warehouse.star import StarSchema


def top_products_per_country(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top `limit` products by sales for each country and category."""
    star = StarSchema.open(spark, data_dir)
    units_df = (
        star.attach(
            star.lines.filter(all_not_null("product_quantity")),
            star.stores("country_code"),
        )
        .groupBy("country_code", "product_code")
        .agg(F.sum("product_quantity").alias("units"))
    )
    # Spark applies the rank limit within each task before the shuffle, so no task receives a whole category.
    rank_window = Window.partitionBy("country_code", "category").orderBy(
        F.desc("total_sales"), "product_code"
    )
    return (
        units_df.join(
            star.products("category", "product_price").filter(
                all_not_null("product_price")
            ),
            "product_code",
        )
        .withColumn("total_sales", F.col("units") * F.col("product_price"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= limit)
        .select(
            "country_code",
            "category",
            "sales_rank",
            "product_code",
            "units",
            as_double("total_sales"),
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes: A for the first 80% of sales, B the next 15%, C the rest."""
    star = StarSchema.open(spark, data_dir)
    product_sales = F.col("total_sales")
    totals_df = materialize(
        star.lines.groupBy("product_code")
        .agg(F.sum("product_quantity").alias("units"))
        .join(star.products("product_price"), "product_code")
        .select(
            "product_code",
            (F.col("units") * F.col("product_price"))
            .cast("decimal(26,2)")
            .alias("total_sales"),
        )
        .filter(product_sales > 0)
    )
    spans = OrderedSpans.by_ranges(
        totals_df.withColumn("descent", -product_sales), ["descent", "product_code"]
    )
    grand_total = F.col("all_sales")
    preceding_sales = F.col("so_far") - product_sales
    return (
        spans.with_running_sums(sales_rank=F.lit(1), so_far=product_sales)
        .rows.withColumn("all_sales", totals_df.agg(F.sum(product_sales)).scalar())
        .select(
            "product_code",
            as_double("total_sales"),
            "sales_rank",
            safe_divide(F.col("so_far"), grand_total).alias("cumulative_share"),
            F.when(100 * preceding_sales < 80 * grand_total, "A")
            .when(100 * preceding_sales < 95 * grand_total, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )


def unsold_products(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Return available products with no sales in `year`, with the date of their last sale before that year."""
    star = StarSchema.open(spark, data_dir)
    sale_year = F.year("sold_at")
    sales_history_df = (
        star.dated(star.lines.filter(F.col("product_quantity") > 0))
        .groupBy("product_code")
        .agg(
            F.count_if(sale_year == year).alias("lines_in_year"),
            F.max(F.when(sale_year < year, F.col("sold_at")))
            .cast("date")
            .alias("last_sold"),
        )
    )
    return (
        star.products("category", "date_added", "still_available")
        .filter("still_available")
        .join(sales_history_df, "product_code", "left")
        .filter(F.zeroifnull("lines_in_year") == 0)
        .select("product_code", "category", "date_added", "last_sold")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_sales: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_sales` sales.

    A `lift` above 1 means the pair occurs more often than expected by chance.
    """
    basket_items_df = _build_baskets(StarSchema.open(spark, data_dir), "date_uuid")
    basket_count = basket_items_df.agg(F.count_distinct("basket")).scalar()
    pairs_df = find_frequent_pairs(basket_items_df, min_sales).toDF(
        "product_a", "product_b", "together", "sales_a", "sales_b"
    )
    lift_denominator = F.col("sales_a").cast("double") * F.col("sales_b")
    return pairs_df.withColumn(
        "lift", F.col("together").cast("double") * basket_count / lift_denominator
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_customers: int = 20,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find product itemsets of any size bought by at least `min_customers` and a `min_support` share of customers."""
    basket_items_df = _build_baskets(StarSchema.open(spark, data_dir), "user_uuid")
    min_count = max(
        min_customers,
        math.ceil(min_support * basket_items_df.select("basket").distinct().count()),
    )
    return find_frequent_itemsets(basket_items_df, min_count).select(
        F.array_join("items", "|").alias("product_codes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("customers"),
    )


def _build_baskets(star: StarSchema, basket_col: str) -> DataFrame:
    basket_items_df = star.lines.select(
        F.col(basket_col).alias("basket"), F.col("product_code").alias("item")
    )
    return materialize(
        basket_items_df.filter(all_not_null("basket", "item")).distinct()
    )
