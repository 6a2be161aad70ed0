"""Exact top-k search by integer inner product, with histogram selection instead of sorting.

Queries and candidates are partitioned into blocks, and each task scores one query block against one candidate block.
The score matrix is never shuffled. Instead, each task emits a histogram per query; Spark sums the histograms and finds
the bin containing the k-th score, and the next pass subdivides that bin. Once the bin is a single value, a final pass
selects the candidates that meet that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import compute_group_count
from tillhouse.llm.vectors import to_matrix, measure, filter_valid_vectors
from tillhouse.session import materialize

QUERY_BLOCK_SIZE = 2048
CANDIDATE_BLOCK_SIZE = 8192
QUERIES_PER_BATCH = 128
BIN_BITS = 11
MAX_SCORE = 2**63 - 1
# The product of two norms bounds the inner product. This factor widens the bound to allow for rounding in the norms.
SAFETY_FACTOR = 1.001


def quantize(vector: Column | str, scale: float) -> Column:
    """Multiply each component by `scale` and round down to a bigint. Non-finite components become null.

    A component that overflows raises an error, or becomes null if its vector also has a non-finite component.
    """
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    overflow_error = F.raise_error(
        "a scaled component does not fit a bigint; use a smaller scale"
    )

    def quantize_component(value: Column) -> Column:
        value = value.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value)).when(
            is_finite, overflow_error
        )

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return each query's top `k` candidates over integer vectors, as `query_id`, `rank`, `key` and `score`.

    Self-matches (same key) are excluded, ties are broken by the smaller key, and a query with fewer than `k`
    candidates returns all of them. Missing components are treated as zero. Rows dropped by `filter_valid_vectors` are
    ignored. All other rows are scored regardless of length, and a score whose absolute value exceeds `MAX_SCORE`
    raises an error. The result is empty if either input is empty. Only the `key` and `vector` columns are read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        materialize(filter_valid_vectors(df, key, vector))
        for df in (queries, candidates)
    )
    grid = _TileGrid.over(queries, candidates, query_block, candidate_block)

    # Invariant: the k-th score is in `[low, low + 2**bits)`, and `wanted` more results must come from that range.
    bits = (2 * grid.bound).bit_length()
    queries = queries.select(
        "id",
        "vector",
        F.lit(-grid.bound).cast("long").alias("low"),
        F.lit(k).alias("wanted"),
    )
    while bits:
        next_bits = max(0, bits - bin_bits)
        queries = materialize(
            queries.select("id", "vector").join(
                _narrow_score_range(grid, queries, bits, next_bits), "id"
            )
        )
        bits = next_bits

    def filter_by_threshold(
        batch: pa.Table, ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        threshold, max_ties = (
            batch[name].to_numpy()[:, None] for name in ("low", "wanted")
        )
        is_tied = scores == threshold
        rows, columns = np.nonzero(
            (scores > threshold) | is_tied & (is_tied.cumsum(axis=1) <= max_ties)
        )
        return pa.table(
            {
                "query_id": batch["id"].take(rows),
                "id": ids[columns],
                "score": scores[rows, columns],
            }
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = grid.scan(
        queries, filter_by_threshold, "query_id long, id long, score long"
    ).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )


@dataclass(frozen=True)
class _TileGrid:
    """A tiled cross join that covers each query-candidate pair exactly once. All scores are in `[-bound, bound]`."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    width: int
    bound: int

    @classmethod
    def over(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        query_block: int,
        candidate_block: int,
    ) -> _TileGrid:
        counts, widths, squared_norms = zip(measure(queries), measure(candidates))
        query_blocks = max(1, math.ceil(counts[0] / query_block))
        num_tiles = compute_group_count(
            candidates, query_blocks * counts[1], candidate_block
        )
        bound = min(
            math.ceil(SAFETY_FACTOR * math.sqrt(math.prod(squared_norms))) + 1,
            MAX_SCORE,
        )
        return cls(
            candidates,
            query_blocks,
            math.ceil(num_tiles / query_blocks),
            max(widths),
            bound,
        )

    def scan(
        self,
        queries: DataFrame,
        reducer: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Score all pairs and apply `reducer` to each query batch, its ascending candidate ids and their scores."""
        width, bound = self.width, self.bound
        # Multiplying doubles is much faster, and is exact as long as every partial sum is below 2**53.
        dtype = np.float64 if bound < 2**53 else np.int64

        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            candidate_table = candidate_table.sort_by("id")
            results = []
            ids = candidate_table["id"].to_numpy()
            matrix = to_matrix(candidate_table["vector"], width, dtype)
            for start in range(0, max(1, len(query_table)), QUERIES_PER_BATCH):
                batch = query_table[start : start + QUERIES_PER_BATCH]
                vectors = to_matrix(batch["vector"], width, dtype)
                is_self = batch["id"].to_numpy()[:, None] == ids
                if bound == MAX_SCORE:
                    _raise_on_overflow(vectors, matrix, ~is_self)
                scores = (vectors @ matrix.T).astype(np.int64)
                scores[is_self] = -bound - 1
                results.append(reducer(batch, ids, scores))
            return pa.concat_tables(results)

        def group_by_tile(
            df: DataFrame,
            num_blocks: int,
            stride: int,
            other_blocks: int,
            other_stride: int,
        ):
            first_tile = stride * F.pmod(F.xxhash64("id"), F.lit(num_blocks))
            tiles = F.sequence(
                first_tile,
                first_tile + other_stride * (other_blocks - 1),
                F.lit(other_stride),
            )
            return df.withColumn("tile", F.explode(tiles)).groupBy("tile")

        rows = (self.query_blocks, self.candidate_blocks)
        columns = (self.candidate_blocks, 1)
        cogrouped = group_by_tile(queries, *rows, *columns).cogroup(
            group_by_tile(self.candidates, *columns, *rows)
        )
        return cogrouped.applyInArrow(score_tile, schema)


def _raise_on_overflow(
    queries: np.ndarray, candidates: np.ndarray, pair_mask: np.ndarray
) -> None:
    """Raise if a pair in `pair_mask` overflows a bigint. A score that fits is exact even if partial sums wrap."""
    norms = (np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates))
    may_overflow = pair_mask & (SAFETY_FACTOR * np.outer(*norms) >= MAX_SCORE)
    for query, mask in zip(queries, may_overflow):
        if any(
            abs(score) > MAX_SCORE
            for score in candidates[mask].astype(object) @ query.astype(object)
        ):
            raise OverflowError(
                "an inner product does not fit a bigint; use a smaller scale"
            )


def _narrow_score_range(
    grid: _TileGrid, queries: DataFrame, bits: int, next_bits: int
) -> DataFrame:
    """Split each query's range into bins of width `2**next_bits`; return `low` and `wanted` of the k-th score's bin."""
    num_bins = 1 << bits - next_bits

    def compute_histograms(
        batch: pa.Table, _: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        low = batch["low"].to_numpy()
        remaining = batch["wanted"].to_numpy().astype(np.int64)
        # The difference between two scores may need all 64 bits.
        bin_ids = (scores - low[:, None]).view(np.uint64) >> next_bits
        in_range = (scores >= low[:, None]) & (bin_ids < num_bins)
        flat_indices = (
            bin_ids.view(np.int64) + num_bins * np.arange(len(batch))[:, None]
        )[in_range]
        counts = np.bincount(flat_indices, minlength=num_bins * len(batch)).reshape(
            -1, num_bins
        )
        # Prune bins that have enough higher scores in this tile alone, since they cannot contain the k-th score.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bin_ids = np.nonzero((counts > 0) & (count_above < remaining[:, None]))
        columns = [
            batch["id"].take(rows),
            remaining[rows],
            low[rows] + (bin_ids << next_bits),
            counts[rows, bin_ids],
        ]
        return pa.table(columns, names=["id", "wanted", "low", "scores"])

    histogram_df = (
        grid.scan(
            queries, compute_histograms, "id long, wanted long, low long, scores long"
        )
        .groupBy("id", "wanted", "low")
        .agg(F.sum("scores").alias("scores"))
    )
    count_above = F.sum("scores").over(
        Window.partitionBy("id").orderBy(F.desc("low"))
    ) - F.col("scores")
    top_bins_df = histogram_df.withColumn(
        "wanted", F.col("wanted") - count_above
    ).filter(F.col("wanted") > 0)
    return top_bins_df.groupBy("id").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )
