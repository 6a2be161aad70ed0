"""Customer segmentation, purchasing behavior and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.graph import build_star_edges, with_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_quantile_scores
from tillhouse.operators.rows import all_not_null
from tillhouse.session import materialize
from tillhouse.warehouse.star import WEB_PORTAL, StarSchema, sales_channel


def customer_totals(star: StarSchema) -> DataFrame:
    """Return the `last_sale` date, `sale_count` and exact `total_sales` per `user_uuid`, including unknown users."""
    lines_df = star.priced(star.dated(star.lines_with("user_uuid")))
    return lines_df.groupBy("user_uuid").agg(
        F.max("sold_at").cast("date").alias("last_sale"),
        F.count_distinct("date_uuid").alias("sale_count"),
        F.sum("amount").alias("total_sales"),
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) scores as quintiles from 1 to 5."""
    scored_df = with_quantile_scores(
        materialize(customer_totals(StarSchema.open(spark, data_dir))),
        bands=5,
        recency_score=F.unix_date("last_sale"),
        frequency_score=F.col("sale_count"),
        value_score=F.col("total_sales"),
    )
    return scored_df.withColumn("total_sales", as_double("total_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each join-year cohort that made a purchase, by years since joining."""
    star = StarSchema.open(spark, data_dir)
    cohorts_df = star.users("join_date").select(
        "user_uuid", F.year("join_date").alias("join_year")
    )
    lines_df = star.dated(star.lines_with("user_uuid"))
    active_years_df = lines_df.select(
        "user_uuid", F.year("sold_at").alias("year")
    ).distinct()
    cohort_sizes_df = cohorts_df.groupBy("join_year").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        active_years_df.join(cohorts_df, "user_uuid")
        .filter(F.col("year") >= F.col("join_year"))
        .groupBy("join_year", (F.col("year") - F.col("join_year")).alias("years_since"))
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes_df, "join_year")
        .withColumn(
            "retention", safe_divide(F.col("active_customers"), F.col("cohort_size"))
        )
    )


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down spending for each customer country by store country and sales channel."""
    star = StarSchema.open(spark, data_dir)
    customer_spend_df = (
        star.attach(
            star.priced(star.lines_with("user_uuid")),
            star.stores("country_code", "store_type"),
        )
        .groupBy(
            "user_uuid", F.col("country_code").alias("store_country"), sales_channel()
        )
        .agg(F.sum("amount").alias("amount"))
    )
    country_spend_df = (
        customer_spend_df.join(star.users("country_code"), "user_uuid")
        .groupBy(
            F.col("country_code").alias("customer_country"), "store_country", "location"
        )
        .agg(F.count("*").alias("customers"), F.sum("amount").alias("total_sales"))
    )
    country_total = F.sum("total_sales").over(Window.partitionBy("customer_country"))
    shares_df = country_spend_df.withColumn(
        "percent_of_spend", safe_divide(100 * F.col("total_sales"), country_total)
    )
    return shares_df.withColumn("total_sales", as_double("total_sales"))


def web_customers_in_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-store purchases of customers who have ever bought online, by country and store type."""
    star = StarSchema.open(spark, data_dir)
    purchases_df = (
        star.attach(
            star.lines_with("user_uuid"), star.stores("country_code", "store_type")
        )
        .groupBy("user_uuid", "country_code", "store_type")
        .agg(F.count("*").alias("lines"), F.sum("product_quantity").alias("units"))
    )
    is_web = F.col("store_type").eqNullSafe(WEB_PORTAL)
    # Each customer has one row per country and store type here, so heavy buyers do not skew the window.
    return (
        purchases_df.withColumn(
            "uses_web", F.max(is_web).over(Window.partitionBy("user_uuid"))
        )
        .filter(F.col("uses_web") & ~is_web)
        .groupBy("country_code", "store_type")
        .agg(
            F.count("*").alias("customers"),
            F.sum("lines").alias("line_count"),
            F.zeroifnull(F.sum("units")).alias("units"),
        )
    )


def card_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared cards, such as households, firms or fraud rings.

    Each group's ID is its smallest `user_uuid`.
    """
    lines_df = StarSchema.open(spark, data_dir).lines
    user_cards_df = materialize(
        lines_df.select("user_uuid", "card_number").distinct()
    ).filter(all_not_null("user_uuid", "card_number"))
    edges_df = build_star_edges(user_cards_df, "user_uuid", "card_number")
    customers_df = materialize(
        with_components(
            user_cards_df.select("user_uuid").distinct(), edges_df, "user_uuid"
        )
    )
    # All users of a card are in the same component, so the card can be attributed to any one of them.
    card_counts_df = (
        user_cards_df.groupBy("card_number")
        .agg(F.min("user_uuid").alias("user_uuid"))
        .groupBy("user_uuid")
        .count()
    )
    groups_df = (
        customers_df.join(card_counts_df, "user_uuid", "left")
        .groupBy("component")
        .agg(
            F.min("user_uuid").alias("group_id"),
            F.count("*").alias("user_count"),
            F.sum("count").alias("card_count"),
        )
    )
    return skew_join(customers_df, groups_df, "component", spread_by="user_uuid").drop(
        "component"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer registrations and use the first one as the master record.

    Two records match if they have the same first name and date of birth, plus the same last name or phone
    number. Matching is transitive, so indirectly linked records belong to the same group.
    """
    star = StarSchema.of_export(spark, data_dir)
    users_df = star.users(
        "row_index", "first_name", "last_name", "date_of_birth", "phone_number"
    )
    normalized_names = {
        name: F.nullif(F.lower(F.trim(name)), F.lit(""))
        for name in ("first_name", "last_name")
    }
    normalized_df = materialize(users_df.withColumns(normalized_names))
    match_keys = [
        F.when(all_not_null(*key_cols), F.to_json(F.struct(*key_cols)))
        for key_cols in (
            ("first_name", "date_of_birth", "last_name"),
            ("first_name", "date_of_birth", "phone_number"),
        )
    ]
    match_keys_df = normalized_df.select(
        "row_index", F.explode(F.array(*match_keys)).alias("clue")
    ).filter(all_not_null("clue"))
    edges_df = build_star_edges(match_keys_df, "row_index", "clue")
    customers_df = materialize(
        with_components(
            normalized_df.select("user_uuid", "row_index"), edges_df, "row_index"
        )
    )
    groups_df = customers_df.groupBy("component").agg(
        F.min_by("user_uuid", "row_index").alias("master_uuid"),
        F.count("*").alias("group_size"),
    )
    return skew_join(customers_df, groups_df, "component", spread_by="row_index").drop(
        "component", "row_index"
    )
