"""Completeness checks for crawls of the store API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import fractional_seconds_between
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import all_not_null
from tillhouse.operators.winners import last_per_key
from tillhouse.sources.landed import read_table
from tillhouse.sources.rest import OK, TOO_MANY_REQUESTS
from tillhouse.warehouse.deliveries import (
    STORE_COUNT_PATH,
    extract_store_count,
    decode_store_responses,
)


def store_crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crawl: expected, fetched and missing stores, throttled and malformed responses, and duration."""
    log_df = read_table(spark, data_dir, "store_api_log")
    responses_df = decode_store_responses(log_df)
    has_record = all_not_null("record")

    order_cols = ["fetched_at", "response_id"]
    store_counts_df = responses_df.filter(
        (F.col("request_path") == STORE_COUNT_PATH) & has_record
    ).select("crawl_id", *order_cols, extract_store_count().alias("expected_stores"))
    expected_df = last_per_key(store_counts_df, ["crawl_id"], order_cols).drop(
        *order_cols
    )

    # Responses without a store record are grouped under a null key within each crawl.
    per_store_df = responses_df.groupBy(
        "crawl_id", F.when(has_record, F.col("store_number")).alias("fetched")
    ).agg(
        F.count("*").alias("response_count"),
        F.count_if(F.col("status_code") == TOO_MANY_REQUESTS).alias("throttled_count"),
        F.count_if((F.col("status_code") == OK) & ~has_record).alias("broken_count"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    expected_stores = F.col("expected_stores")
    return (
        skew_join(
            per_store_df,
            expected_df,
            "crawl_id",
            "left",
            spread_by="fetched",
            keys_like=log_df,
        )
        .groupBy("crawl_id", "expected_stores")
        .agg(
            F.count("fetched").alias("fetched_stores"),
            (expected_stores - F.count_if(F.col("fetched") < expected_stores)).alias(
                "missing_stores"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("response_count", "throttled_count", "broken_count")
            ),
            fractional_seconds_between(F.min("first"), F.max("last")).alias(
                "duration_seconds"
            ),
        )
    )
