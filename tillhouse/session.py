"""Spark session setup, the shared working directory, and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10
# Star schema rows are mostly hex and decimal digits, which Spark's default codec cannot compress.
STAR_COMPRESSION_CODEC = "zstd"
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A warehouse run compiles more than the 100 codegen stages that Spark caches by default, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The settings do not affect results."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise TillhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root. Each Spark application has a subdirectory, which can be deleted once it has ended."""
    return f"{get_shared_dir(spark)}/tillhouse"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write `frame` to the shared directory as Parquet, with the given writer `options`, and read it back.

    Unlike a cache, the copy survives executor loss, and Spark knows its actual size when planning joins.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that small tables use the cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
