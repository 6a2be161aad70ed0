"""Helpers for streaming into warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.rows import create_empty_df
from tillhouse.operators.sizes import estimate_size_bytes
from tillhouse.plans.incremental.decisions import NEW
from tillhouse.session import materialize
from tillhouse.sources.landed import stream_table
from tillhouse.warehouse.cleaning import clean_orders
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Snapshot, Warehouse

# Stages the changes for one micro-batch. Must be idempotent, because Spark can replay a batch after a restart.
BatchStep = Callable[[DataFrame], Sequence[Snapshot]]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch. Defaults to all available files.
        every: processing-time interval, such as `1 minute`. If set, the query runs until stopped; by default it
            ends once all available data is processed.
    """

    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: BatchStep,
    trigger_config: Pace,
) -> None:
    """Pass each micro-batch to `batch_fn` and commit its staged snapshots atomically. Failures propagate to the caller.

    `job_name` is also the name of the main output table, which is created even if no data arrives.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.commit(*batch_fn(batch_df))

    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job_name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger_kwargs)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if job_name not in warehouse:
        warehouse.commit(*batch_fn(create_empty_df(warehouse.spark, stream_df.schema)))


def process_new_lines(
    data_dir: str,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: BatchStep,
    trigger_config: Pace,
) -> None:
    """Deduplicate and clean new order lines from the feed, then pass them to `batch_fn`, which need not be idempotent."""

    def process_batch(messages_df: DataFrame) -> list[Snapshot]:
        new_messages_df, receipts_snapshot = deduplicate_messages(
            messages_df, warehouse, job_name
        )
        return [receipts_snapshot, *batch_fn(clean_orders(new_messages_df))]

    run_stream(
        read_new_line_messages(warehouse.spark, data_dir, trigger_config),
        warehouse,
        job_name,
        process_batch,
        trigger_config,
    )


def read_new_line_messages(
    spark: SparkSession, data_dir: str, trigger_config: Pace
) -> DataFrame:
    """Return the stream of messages for new order lines, including redeliveries."""
    return stream_table(
        spark, data_dir, "order_feed", trigger_config.files_per_batch
    ).filter(F.col("kind") == NEW)


def deduplicate_messages(
    messages_df: DataFrame, warehouse: Warehouse, job_name: str
) -> tuple[DataFrame, Snapshot]:
    """Return the unprocessed messages and a snapshot that appends their IDs to the job's receipts table.

    Only receipts within the batch's ID range are read. Committing the receipts atomically with the batch output
    makes replays idempotent.
    """
    table_name = f"{job_name}_receipts"
    new_df = materialize(messages_df.distinct())
    if table_name in warehouse:
        min_id, max_id = new_df.agg(F.min("message_id"), F.max("message_id")).first()
        receipts_df = warehouse.read(table_name).filter(
            F.col("message_id").between(min_id, max_id)
        )
        new_df = materialize(
            new_df.join(
                prefilter_by_keys(receipts_df, new_df, "message_id"),
                "message_id",
                "left_anti",
            )
        )
    return new_df, warehouse.stage_append(table_name, new_df.select("message_id"))


def cache_dimension_view(
    spark: SparkSession, data_dir: str, view_fn: Callable[[StarSchema], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a getter for a cached dimension view to join batches to, refreshed only when its input files change."""
    view_cache: dict[tuple, DataFrame] = {}

    def get_view() -> DataFrame:
        view_df = view_fn(StarSchema.open(spark, data_dir))
        cache_key = (estimate_size_bytes(view_df), *sorted(view_df.inputFiles()))
        if cache_key not in view_cache:
            view_cache.clear()
            view_cache[cache_key] = materialize(view_df)
        return view_cache[cache_key]

    return get_view


def stage_incremental_totals(
    warehouse: Warehouse, table_name: str, deltas_df: DataFrame, keys: Sequence[str]
) -> Snapshot:
    """Add a batch's deltas to an aggregate table and stage the result. Assumes a small table with one row per key."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in deltas_df.columns
        if column not in keys
    ]
    return warehouse.stage(
        table_name,
        warehouse.read_like(table_name, deltas_df)
        .unionByName(deltas_df)
        .groupBy(*keys)
        .agg(*sum_exprs),
    )
