"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast join threshold in bytes. It is negative if auto-broadcast is disabled."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition compressed text to parse it in parallel, if it might otherwise be read by a single task.

    Larger inputs are already split by the scan and are not shuffled. Streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes <= _get_sql_conf(df).filesMaxPartitionBytes()
        else df
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
