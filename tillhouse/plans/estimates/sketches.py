"""Approximate analytics using fixed-size sketches, where exact results would need another fact table shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import find_orphan_keys
from tillhouse.operators.rows import all_not_null, stack_columns, union_all
from tillhouse.session import materialize
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import DATES

# 2**13 registers take at most 8 KB and give a standard error of 1.2%.
HLL_REGISTER_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the count error of a frequent-items sketch is below 0.1% of the rows.
HOT_KEY_COUNTERS = 3_000
HOT_KEY_COLUMNS = ("product_code", "store_code", "user_uuid", "card_number")
MERGE_GROUPS = 256


def approx_customers_by_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and year. Rows with a null `year` cover all years.

    The yearly HyperLogLog sketches are written to `customer_sketches`, so they can later be merged for any set of
    stores or years, as is done here for the all-years rows.
    """
    star = StarSchema.open(spark, data_dir)
    yearly_sketches = (
        star.dated(star.lines_with("store_code", "user_uuid"))
        .groupBy("store_code", F.year("sold_at").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("user_uuid", HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    stored_sketches = Warehouse(spark, output_dir).replace(
        "customer_sketches", yearly_sketches
    )
    all_years_sketches = stored_sketches.groupBy("store_code").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return union_all([stored_sketches, all_years_sketches]).select(
        "store_code",
        "year",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("customers"),
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale value per store type."""
    star = StarSchema.open(spark, data_dir)
    sales = (
        star.priced(star.lines_with("date_uuid"))
        .groupBy("date_uuid", "store_code")
        .agg(F.sum("amount").cast("double").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.attach(sales, star.stores("store_type"))
        .groupBy("store_type")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, stores, customers and cards that appear on at least 1% of order lines, in a single scan.

    The reporting threshold is an estimated 0.75%, which allows for sketch error in either direction. Only the
    sketches are shuffled, and they are merged in two stages so that no task receives one from every partition.
    """
    lines = StarSchema.open(spark, data_dir).lines
    num_counters = F.lit(HOT_KEY_COUNTERS)
    min_share = 0.0075
    sketches = [
        F.call_function("approx_top_k_accumulate", name, num_counters).alias(name)
        for name in HOT_KEY_COLUMNS
    ]
    return (
        lines.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("lines"), *sketches)
        .select(
            "lines",
            stack_columns(
                {name: F.col(name) for name in HOT_KEY_COLUMNS}, "column_name", "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
        .select(
            "column_name",
            "lines",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(200))),
        )
        .filter(all_not_null("item") & (F.col("count") >= min_share * F.col("lines")))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("line_estimate"),
        )
    )


def approx_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with no match in the date dimension, shuffling only 8-byte key hashes.

    A Bloom filter would have to grow with the dimension and be broadcast to every executor, whereas hashes are
    partitioned like any join key. There are no false positives, and an orphan is missed only on a hash collision.
    """
    star = StarSchema.of_export(spark, data_dir)
    key_hash = F.xxhash64("date_uuid").alias("fingerprint")
    lines = star.lines_with("date_uuid").select("row_index", "date_uuid", key_hash)
    orphan_hashes = materialize(
        find_orphan_keys(
            lines, star.rows(DATES).select(key_hash), "fingerprint"
        ).select("fingerprint")
    )
    return skew_join(lines, orphan_hashes, "fingerprint", spread_by="row_index").select(
        "row_index", "date_uuid"
    )
