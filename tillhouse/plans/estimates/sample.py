"""Sampling of the star schema into a small warehouse for development and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_null_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import DIMENSIONS, ORDERS, Table

NUM_HASH_BUCKETS = 2**32


def sample_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a `share` of customers and write all their order lines and only the dimension rows they reference.

    The tables are named `sample_<table>`. Customers are selected by hashing the seed and `user_uuid`, so the sample
    does not depend on row order or purchase volume. Returns the sampled lines with a count of how many of their
    five foreign keys have a match in the sampled dimensions.
    """
    warehouse = Warehouse(spark, output_dir)
    all_lines_df = drop_null_keys(
        ORDERS.load(read_table(spark, data_dir, ORDERS.source)), "user_uuid"
    )
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "user_uuid"), F.lit(NUM_HASH_BUCKETS))
    orders_snapshot = warehouse.stage(
        f"sample_{ORDERS.name}",
        all_lines_df.filter(hash_bucket < share * NUM_HASH_BUCKETS),
    )
    sampled_lines_df = warehouse.scan(orders_snapshot)

    def stage_referenced_rows(table: Table) -> Snapshot:
        # Parse only the join key before the semi join, so that only the matching rows are cleaned.
        raw_df = read_table(spark, data_dir, table.source).withColumn(
            "_key", table.rules.value(table.key)
        )
        foreign_keys_df = sampled_lines_df.select(
            F.col(table.key).alias("_key")
        ).distinct()
        referenced_df = skew_join(
            drop_null_keys(raw_df, "_key"),
            foreign_keys_df,
            "_key",
            "left_semi",
            spread_by="*",
            keys_like=raw_df,
        ).drop("_key")
        return warehouse.stage(f"sample_{table.name}", table.load(referenced_df))

    warehouse.commit(
        orders_snapshot, *run_concurrently(spark, stage_referenced_rows, DIMENSIONS)
    )

    result_df = sampled_lines_df.withColumn("known_references", F.lit(0))
    for table in DIMENSIONS:
        dimension_keys_df = (
            warehouse.read(f"sample_{table.name}")
            .select(table.key, F.lit(1).alias("held"))
            .distinct()
        )
        result_df = (
            skew_join(
                result_df,
                dimension_keys_df,
                table.key,
                "left",
                spread_by="row_index",
                keys_like=sampled_lines_df,
            )
            .withColumn(
                "known_references", F.col("known_references") + F.zeroifnull("held")
            )
            .drop("held")
        )
    return result_df.select("row_index", "user_uuid", "known_references")
