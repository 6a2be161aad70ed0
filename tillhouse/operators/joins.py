"""Skew-aware joins between a large DataFrame and a lookup table with unique keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import named, stack_columns, union_all
from tillhouse.operators.sizes import get_broadcast_threshold, fits_broadcast

SAMPLE_FRACTION = 0.01
# Any key beyond this limit accounts for under 0.2% of the rows, and is left to Spark's adaptive skew join.
MAX_HOT_KEYS = 500
# A hot key gets this many salts for each partition that its rows would fill, so that they hash evenly.
SALTS_PER_PARTITION = 16
# Each Bloom filter row holds a word index and a 64-bit word, in which each key sets a few bits.
SIEVE_ROW_BYTES, SIEVE_BITS_PER_KEY = 16, 3


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | None = None,
    keys_like: DataFrame | Callable[[str], Mapping[Any, float]] | None = None,
) -> DataFrame:
    """Join `df` to the lookup `table` on `key` without sending all rows of a hot key to a single task.

    Spark broadcasts a table within the session's broadcast threshold; no hint forces it to. A larger table is
    shuffled: hot keys are salted in proportion to their frequency, and their lookup rows are replicated once per
    salt. The join strategy never affects the result.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: the column to derive the salt from, which should vary within a key, or `*` for the whole row.
            Defaults to the input partition ID, which needs no extra column and is equally stable under task retries.
        keys_like: a DataFrame to sample for hot keys if `df` is expensive to compute, or a function that returns them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(table):
        return df.join(table, key, how)

    table = prefilter_by_keys(table, df, key)
    num_partitions = _get_shuffle_partitions(df)
    hot_keys = (
        keys_like(key)
        if callable(keys_like)
        else find_hot_keys(df if keys_like is None else keys_like, [key])[key]
    )
    if not hot_keys:
        return df.join(table, key, how)

    num_salts = _salt_count(
        key,
        {
            value: math.ceil(SALTS_PER_PARTITION * num_partitions * hot_keys[value])
            for value in hot_keys
        },
    )
    salt_source = F.spark_partition_id() if spread_by is None else F.xxhash64(spread_by)
    salted_df = df.withColumn("_salt", F.pmod(salt_source, num_salts).cast("int"))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def prefilter_by_keys(table: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large `table` at scan time to the join keys present in a small `df`.

    Spark cannot broadcast the preserved side of an outer or anti join, and would shuffle the whole table for every
    small batch. If the keys of `df` exceed the broadcast threshold, the table is returned unchanged. The keys are
    deduplicated first, because a key repeated millions of times compresses to almost nothing on disk.
    """
    keys_df = df.select(*keys)
    if not fits_broadcast(keys_df):
        return table
    return table.join(keys_df.distinct(), list(keys), "left_semi").select(
        *map(named, table.columns)
    )


def bloom_prefilter_by_keys(table: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
    """Like `prefilter_by_keys`, for a relatively small `df` that may not fit a broadcast. May keep false positives."""
    keys_df = df.select(*keys)
    if fits_broadcast(keys_df) or not _can_bloom_filter(table, keys_df):
        return prefilter_by_keys(table, df, *keys)
    return _apply_bloom_filter(table, keys_df, "left_semi")


def sparse_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `left` or `left_anti` join in which most rows have no match, avoiding a shuffle of those rows.

    If the table cannot be broadcast, Spark would shuffle all of `df`. Instead, only rows that pass a Bloom filter on
    the table's keys are joined, and the result is still exact. `df` is then read twice, so it should be materialized.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a sparse join cannot be a {how} join")
    keys_df = table.select(*keys)
    if fits_broadcast(table) or not _can_bloom_filter(df, keys_df):
        return df.join(table, list(keys), how)
    return union_all(
        [
            _apply_bloom_filter(df, keys_df, "left_semi").join(table, list(keys), how),
            _apply_bloom_filter(df, keys_df, "left_anti"),
        ]
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], share: float | None = None
) -> dict[str, dict[Any, float]]:
    """For each key column, map the values (including null) found in at least `share` of a sample to their shares.

    `share` defaults to half a shuffle partition. The columns must have the same type, and are sampled in one scan.
    The sample only affects partitioning, so a hot key that it misses is still joined correctly.
    """
    counts = (
        df.sample(fraction=SAMPLE_FRACTION, seed=0)
        .select(stack_columns({key: F.col(key) for key in keys}, "key", "value"))
        .groupingSets([["key", "value"], ["key"]], "key", "value")
        .agg(F.grouping("value").alias("is_total"), F.count("*").alias("row_count"))
        .orderBy(F.desc("is_total"), F.desc("row_count"))
        .take(len(keys) * (1 + MAX_HOT_KEYS))
    )
    share = share or 0.5 / _get_shuffle_partitions(df)
    hot_keys = {key: {} for key in keys}
    sample_size = counts[0].row_count if counts else 0
    # Require two standard deviations above the threshold, so that noise in a small sample does not flag normal keys.
    min_count = max(2, share * sample_size + 2 * math.sqrt(share * sample_size))
    for row in counts[len(keys) :]:
        if row.row_count >= min_count:
            value = bytes(row.value) if isinstance(row.value, bytearray) else row.value
            hot_keys[row.key][value] = row.row_count / sample_size
    return hot_keys


def _can_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Check that a filter can be broadcast and key types match, as equal values of different types hash differently."""
    return (
        get_broadcast_threshold(df) >= SIEVE_ROW_BYTES
        and df.select(keys_df.columns).dtypes == keys_df.dtypes
    )


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows whose key may be in `keys_df` (`left_semi`), or all others (`left_anti`), without shuffling `df`.

    The Bloom filter is a table sized to fit the broadcast threshold. The false positive rate is about 10% at
    two keys per three bytes of that threshold, and rises with the number of keys.
    """
    num_words = 2 ** int(math.log2(get_broadcast_threshold(df) // SIEVE_ROW_BYTES))
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 6 * SIEVE_BITS_PER_KEY).bitwiseAND(
        num_words - 1
    )
    bitmask = F.lit(0)
    for i in range(SIEVE_BITS_PER_KEY):
        bitmask = bitmask.bitwiseOR(
            F.call_function(
                "shiftleft", one, F.shiftright(key_hash, 6 * i).bitwiseAND(63)
            )
        )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.coalesce(F.bit_or(bitmask), F.lit(0)).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter_df),
        (word_index == F.col("_word"))
        & (F.col("_bits").bitwiseAND(bitmask) == bitmask),
        how,
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count(key: str, salt_counts: Mapping[Any, int]) -> Column:
    """Return the number of salts for each row's key. Keys that are not hot cost one hash lookup and get one salt."""
    non_null_counts = {
        value: count for value, count in salt_counts.items() if value is not None
    }
    num_salts = F.when(F.isnull(key), salt_counts.get(None, 1))
    if non_null_counts:
        salt_count_map = F.map_from_arrays(
            F.lit(list(non_null_counts)), F.lit(list(non_null_counts.values()))
        )
        num_salts = num_salts.when(
            F.col(key).isin(*non_null_counts), F.element_at(salt_count_map, F.col(key))
        )
    return num_salts.otherwise(1)
