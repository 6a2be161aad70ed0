"""Streaming jobs that ingest order lines, with or without foreign key validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, prefilter_by_keys
from tillhouse.operators.rows import all_not_null
from tillhouse.plans.incremental.update import stage_validated_lines
from tillhouse.session import materialize
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_messages,
    process_new_lines,
    read_new_line_messages,
    cache_dimension_view,
    run_stream,
)
from tillhouse.warehouse.cleaning import clean_orders
from tillhouse.warehouse.star import StarSchema, is_published
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import CARDS, PRODUCTS, STORES, USERS

# Date records for new sales arrive separately from their order lines, so the date key cannot be validated on arrival.
CHECKED_DIMENSIONS = (USERS, CARDS, STORES, PRODUCTS)


def stream_load_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Clean new order lines as they arrive and append each exactly once to `streamed_orders`.

    If `output_dir` contains a published star schema, the same commit writes each line that has a row number to the
    fact table, or quarantines it until all its foreign keys resolve.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "streamed_orders"

    def append_batch(messages: DataFrame) -> list[Snapshot]:
        new_messages, dedup_snapshot = deduplicate_messages(
            messages, warehouse, table_name
        )
        lines_snapshot = warehouse.stage_append(
            table_name,
            clean_orders(new_messages).drop("received_at", "kind", "row_index"),
        )
        return [
            dedup_snapshot,
            lines_snapshot,
            *(
                stage_validated_lines(warehouse, new_messages, {})
                if is_published(warehouse)
                else []
            ),
        ]

    run_stream(
        read_new_line_messages(spark, data_dir, pace),
        warehouse,
        table_name,
        append_batch,
        pace,
    )
    return warehouse.read(table_name)


def stream_key_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Route new order lines to `checked_orders` or `checked_orders_quarantine`, and return the orphan keys.

    Quarantined lines include their `reasons`. A dimension's keys are reloaded only when its files change.
    """
    warehouse = Warehouse(spark, output_dir)
    valid_table = "checked_orders"
    quarantine_table = "checked_orders_quarantine"
    key_loaders = [
        cache_dimension_view(spark, data_dir, partial(StarSchema.keys, table=table))
        for table in CHECKED_DIMENSIONS
    ]

    def validate_batch(lines: DataFrame) -> list[Snapshot]:
        flagged_df = materialize(
            flag_orphan_keys(lines, [load_keys() for load_keys in key_loaders])
        )
        is_valid = F.size("reasons") == 0
        return [
            warehouse.stage_append(
                valid_table, flagged_df.filter(is_valid).drop("reasons")
            ),
            warehouse.stage_append(quarantine_table, flagged_df.filter(~is_valid)),
        ]

    process_new_lines(data_dir, warehouse, valid_table, validate_batch, pace)
    return warehouse.read(quarantine_table).select("message_id", F.inline("reasons"))


def flag_orphan_keys(
    lines: DataFrame, dimension_keys: Sequence[DataFrame]
) -> DataFrame:
    """Add `reasons`, with a `column_name` and `missing_value` for each non-null key missing from its dimension."""
    joined_df, reasons = lines, []
    for keys_df in dimension_keys:
        join_key = keys_df.columns[0]
        match_flag = f"_knows_{keys_df.columns[0]}"
        lookup_df = prefilter_by_keys(keys_df, lines, join_key).withColumn(
            match_flag, F.lit(True)
        )
        joined_df = skew_join(
            joined_df,
            lookup_df,
            join_key,
            "left",
            spread_by="message_id",
            keys_like=lines,
        )
        reason = F.struct(
            F.lit(join_key).alias("column_name"), F.col(join_key).alias("missing_value")
        )
        reasons.append(F.when(all_not_null(join_key) & F.isnull(match_flag), reason))
    return joined_df.select(
        *lines.columns, F.array_compact(F.array(*reasons)).alias("reasons")
    )
