"""Measure a job's shuffle size from the shuffle files written by a local Spark session."""

from contextlib import suppress
from pathlib import Path


def measure_shuffle_bytes(spark, job):
    """Run `job` and return its result and the total size in bytes of the shuffle files it wrote."""
    existing_files = _get_shuffle_file_sizes(spark)
    result = job()
    return result, sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def _get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            # Spark may delete an earlier job's shuffle files at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
