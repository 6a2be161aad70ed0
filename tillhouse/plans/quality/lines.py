"""Order line quality checks: duplicates, name mismatches, invalid dates, mistyped codes and their impact on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import expiry_day
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import find_primary_key_violations, find_orphan_keys
from tillhouse.operators.rows import all_not_null, stack_columns, union_all
from tillhouse.session import materialize
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.star import StarSchema, line_amount
from tillhouse.warehouse.tables import (
    CARDS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
)


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines of the same sale with identical cleaned values, which were probably entered more than once.

    Duplicates are rare, so row hashes are counted first and only lines that share a hash are compared in full.
    """
    compare_cols = [*(table.key for table in DIMENSIONS), "product_quantity"]
    lines_df = (
        StarSchema.of_export(spark, data_dir)
        .lines_with("date_uuid")
        .withColumn("fingerprint", F.xxhash64(*compare_cols))
    )
    duplicate_hashes_df = materialize(
        find_primary_key_violations(lines_df, "fingerprint").select("fingerprint")
    )
    return (
        skew_join(lines_df, duplicate_hashes_df, "fingerprint", spread_by="row_index")
        .groupBy(compare_cols)
        .agg(
            F.min("row_index").alias("first_row_index"),
            F.max("row_index").alias("last_row_index"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_row_index", "last_row_index", "copies", "date_uuid", "product_code"
        )
    )


def order_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by whether their name matches their own customer, another customer or no customer.

    Cleaning drops these names as unreliable; this report measures how unreliable they are.
    """
    star = StarSchema.of_export(spark, data_dir)
    full_name = F.when(
        all_not_null("first_name", "last_name"),
        F.to_json(F.array("first_name", "last_name")),
    )
    raw_df = read_table(spark, data_dir, ORDERS.source)
    lines_df = ORDERS.rules.read(raw_df.select("user_uuid", full_name.alias("name")))
    users_df = star.users("first_name", "last_name").select(
        "user_uuid", full_name.alias("own_name"), F.lit(True).alias("has_user")
    )
    known_names_df = (
        star.rows(USERS)
        .select(full_name.alias("name"))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )

    counts_df = lines_df.groupBy("user_uuid", "name").count()
    counts_df = skew_join(
        counts_df, users_df, "user_uuid", "left", spread_by="name", keys_like=lines_df
    )
    counts_df = skew_join(
        counts_df,
        known_names_df,
        "name",
        "left",
        spread_by="user_uuid",
        keys_like=lines_df,
    )
    outcome = (
        F.when(F.isnull("name"), "no_name")
        .when(F.isnull("has_user"), "no_user")
        .when(F.col("name") == F.col("own_name"), "same")
        .when(F.col("is_known"), "other_user")
        .otherwise("unknown_name")
    )
    return counts_df.groupBy(outcome.alias("outcome")).agg(
        F.sum("count").alias("line_count"),
        F.count_distinct("user_uuid").alias("user_count"),
    )


def sale_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines sold before the customer joined, store opened or product was added, or after the card expired."""
    star = StarSchema.of_export(spark, data_dir)
    expiries_df = (
        star.rows(CARDS)
        .groupBy("card_number")
        .agg(F.max(expiry_day(F.col("expiry_date"))).alias("expires"))
    )
    lines_df = star.dated(star.lines).withColumn(
        "sold_on", F.col("sold_at").cast("date")
    )
    for dim_df in (
        star.users("join_date"),
        expiries_df,
        star.products("date_added"),
        star.stores("opening_date"),
    ):
        lines_df = star.attach(lines_df, dim_df, "left")

    sold_on = F.col("sold_on")
    start_cols = {
        "before_join": "join_date",
        "before_opening": "opening_date",
        "before_added": "date_added",
    }
    violations = {
        rule: F.when(sold_on < F.col(column), F.col(column))
        for rule, column in start_cols.items()
    }
    violations["after_expiry"] = F.when(sold_on > F.col("expires"), F.col("expires"))
    return (
        lines_df.select(
            "row_index", "sold_on", stack_columns(violations, "rule", "limit_date")
        )
        .filter(all_not_null("limit_date"))
        .select("row_index", "rule", "sold_on", "limit_date")
    )


def sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all order lines by the first issue, if any, that excludes them from a sales report.

    The reports join different dimensions and so exclude different lines; this explains why their totals differ.
    """
    star = StarSchema.open(spark, data_dir)
    lines_df = star.lines
    for dim_df in (
        star.sales(),
        star.products("product_price").withColumn("has_product", F.lit(True)),
        star.stores().withColumn("has_store", F.lit(True)),
    ):
        lines_df = star.attach(lines_df, dim_df, "left")
    null_checks = {
        "no_product": "has_product",
        "no_price": "product_price",
        "no_quantity": "product_quantity",
        "no_moment": "sold_at",
        "no_store": "has_store",
    }
    outcome = F.coalesce(
        *(F.when(F.isnull(column), reason) for reason, column in null_checks.items()),
        F.lit("complete"),
    )
    return lines_df.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"),
        F.sum("product_quantity").alias("units"),
        F.sum(line_amount()).cast("double").alias("total_sales"),
    )


def suggest_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan store and product codes that match exactly one known code after trimming and ignoring case.

    The warehouse matches codes exactly and quarantines these lines; this report suggests fixes to apply at the source.
    """
    star = StarSchema.of_export(spark, data_dir)
    repair_dfs = []
    for table in (STORES, PRODUCTS):
        normalised_key = F.upper(F.trim(table.key)).alias("loose")
        known_df = (
            star.keys(table)
            .groupBy(normalised_key)
            .agg(F.min(table.key).alias("meant"), F.count("*").alias("codes"))
        )
        orphans_df = find_orphan_keys(
            star.lines, star.rows(table), table.key
        ).withColumn("loose", normalised_key)
        repair_dfs.append(
            orphans_df.join(known_df.filter(F.col("codes") == 1), "loose").select(
                F.lit(table.key).alias("column_name"),
                F.col(table.key).alias("written"),
                "meant",
                F.col("row_count").alias("line_count"),
            )
        )
    return union_all(repair_dfs)
