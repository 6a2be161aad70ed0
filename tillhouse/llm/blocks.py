"""Corpus-wide counts for jobs that have far more keys than documents.

A Spark row for every word of every document costs more than the text itself. Documents are therefore hash-partitioned
into blocks of bounded size. Each block pre-aggregates its key counts and shuffles them, packed in one row per shard;
each shard sums them and returns the totals. A key that is in every document thus costs one entry per block. When even
that is too much for one task, a tree aggregation first sums the counts within sections (groups of blocks).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from tillhouse.llm.frames import compute_group_count

BLOCK_BYTES = 8 << 20
# Assumed per-row overhead on top of the text, so that blocks of empty texts are bounded too.
ROW_BYTES = 64
# Maximum number of blocks, or sections of blocks, from which one task receives the same key.
FAN_IN = 2**15


def assign_blocks(
    texts_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Add a `block` column to a DataFrame with `id` and `text`, and return it with the number of blocks.

    The hash includes the id, so duplicate texts spread across blocks. Within one query, all passes over the result
    reuse its shuffle.
    """
    total_bytes = (
        texts_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = compute_group_count(texts_df, total_bytes, block_bytes)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks))
    return texts_df.withColumn("block", block).repartition("block"), num_blocks


def compute_section_sizes(num_blocks: int, fan_in: int) -> list[int]:
    """Return the blocks per section at each intermediate aggregation level. Up to `fan_in` blocks need no such level."""
    if fan_in < 2:
        raise ValueError("a section has at least two blocks")
    return list(
        takewhile(lambda size: size < num_blocks, (fan_in**level for level in count(1)))
    )


def group_by_section(df: DataFrame, size: int) -> GroupedData:
    """Group rows keyed by `block` and `shard` so that rows with the same section and shard are co-located.

    A section has as many groups as blocks, which keeps each group about the size of one block's output.
    """
    return df.withColumn(
        "group", F.expr(f"block - block % {size} + shard % {size}")
    ).groupBy("group")


def packed_counts_schema(key_type: str) -> str:
    """Return the DDL schema of packed counts."""
    return f"block long, shard long, keys array<{key_type}>, counts array<long>"


def pack_counts(
    block: int, shards: np.ndarray, keys: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Pack a block's distinct keys and their counts into one row per non-empty shard."""
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block, np.int64),
            "shard": shards[order[offsets[:-1]]].astype(np.int64),
            "keys": unflatten_lists(keys.take(order), offsets),
            "counts": unflatten_lists(counts[order].astype(np.int64), offsets),
        }
    )


def compute_corpus_totals(
    tallies: DataFrame, section_sizes: Sequence[int], at_least: int
) -> DataFrame:
    """Replace each block's counts with corpus-wide totals, and drop keys whose total is below `at_least`."""

    def compute_shard_totals(shard: pa.Table) -> pa.Table:
        entries = _CountEntries(shard)
        return entries.answers(entries.totals(), at_least)

    def propagate_totals(block_counts: pa.Table, section_totals: pa.Table) -> pa.Table:
        entries = _CountEntries(pa.concat_tables([block_counts, section_totals]))
        return entries.answers(entries.totals(first_row=len(block_counts)), at_least)[
            : len(block_counts)
        ]

    if not section_sizes:
        return tallies.groupBy("shard").applyInArrow(
            compute_shard_totals, tallies.schema
        )
    size, *remaining_sizes = section_sizes
    totals_df = compute_corpus_totals(
        _aggregate_section_counts(tallies, size), remaining_sizes, at_least
    )
    return (
        group_by_section(tallies, size)
        .cogroup(group_by_section(totals_df, size))
        .applyInArrow(propagate_totals, tallies.schema)
    )


def compute_corpus_size(tallies: DataFrame, section_sizes: Sequence[int]) -> DataFrame:
    """Return one row with the sum of all counts, `total`, and the number of keys with a non-zero count, `distinct`."""

    def compute_shard_size(shard: pa.Table) -> pa.Table:
        totals = _CountEntries(shard).totals()
        return pa.table(
            {"total": [int(totals.sum())], "distinct": [int(np.count_nonzero(totals))]}
        )

    by_shard = reduce(_aggregate_section_counts, section_sizes, tallies).groupBy(
        "shard"
    )
    shard_sizes_df = by_shard.applyInArrow(
        compute_shard_size, "total long, distinct long"
    )
    return shard_sizes_df.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in shard_sizes_df.columns
        )
    )


def _aggregate_section_counts(tallies: DataFrame, size: int) -> DataFrame:
    """Sum the counts within each section of `size` blocks, keyed by the section's first block."""

    def merge_counts(group: pa.Table) -> pa.Table:
        entries = _CountEntries(group)
        block = group["block"][0].as_py()
        first_indices = run_offsets(np.maximum.accumulate(entries.numbers))[:-1]
        return pack_counts(
            block - block % size,
            entries.shards[first_indices],
            entries.keys.take(first_indices),
            entries.totals(),
        )

    return group_by_section(tallies, size).applyInArrow(merge_counts, tallies.schema)


class _CountEntries:
    """Flattened packed counts. `numbers` dictionary-encodes each (shard, key) pair in order of first appearance."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.keys = rows["keys"].combine_chunks().flatten()
        self.counts, self.offsets = flatten_lists(rows["counts"].combine_chunks())
        self.shards = np.repeat(rows["shard"].to_numpy(), np.diff(self.offsets))
        composite_keys = pa.array(
            self.shards << 32 | self.keys.dictionary_encode().indices.to_numpy()
        )
        self.numbers = composite_keys.dictionary_encode().indices.to_numpy()

    def totals(self, first_row: int = 0) -> np.ndarray:
        """Sum the counts of each distinct key, starting at `first_row`."""
        start = self.offsets[first_row]
        num_keys = self.numbers.max(initial=-1) + 1
        return np.bincount(self.numbers[start:], self.counts[start:], num_keys).astype(
            np.int64
        )

    def answers(self, totals: np.ndarray, at_least: int) -> pa.Table:
        """Return the rows with counts replaced by `totals`, dropping keys whose total is below `at_least`."""
        totals = totals[self.numbers]
        keep_mask = totals >= at_least
        offsets = lengths_to_offsets(segment_sums(keep_mask, self.offsets))
        list_columns = {
            "keys": unflatten_lists(self.keys.filter(keep_mask), offsets),
            "counts": unflatten_lists(totals[keep_mask], offsets),
        }
        return pa.table(
            {"block": self.rows["block"], "shard": self.rows["shard"], **list_columns}
        )
