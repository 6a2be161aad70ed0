"""Approximate nearest neighbour search by inner product, using windows on several Hilbert curves.

Spark range-partitions the keys of all curves and numbers the candidates along each. A query is scored against the
segments within a search radius of its position on every curve, and the results are merged and ranked by exact score.
The radius is calibrated on a sample of queries: it is the smallest that meets the target recall against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import unflatten_lists, flatten_lists, run_offsets
from tillhouse.llm.frames import compute_group_count
from tillhouse.llm.hilbert import HilbertCurves
from tillhouse.llm.vectors import to_matrix, rank_top_k, measure, filter_valid_vectors
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.session import materialize

NEIGHBOURS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
RANKED_SCHEMA = "query_id long, rank int, id long, score double"
SCORES_PER_BATCH = 2**18
RESULTS_PER_GROUP = 2**19


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the search.

    More `curves` mean a larger shuffle but a smaller search radius. The two sample sizes bound what is collected to
    the driver.
    """

    curves: int = 24
    recall: float = 0.95
    segment_rows: int = 512
    fitting_sample: int = 4096
    recall_sample: int = 256
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tuning: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate `k` nearest candidates: `query_id`, `rank`, `key` and the exact inner product `score`.

    A candidate with the query's own key is skipped, ties go to the smaller key, and a query with fewer than `k`
    candidates gets them all. Missing components count as zero. Zero vectors and rows dropped by `filter_valid_vectors`
    are ignored. If either input is empty, so is the result. No other column is read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        filter_valid_vectors(df, key, vector).filter("square > 0")
        for df in (queries, candidates)
    )
    queries, candidates = materialize(queries), materialize(
        _limit_duplicate_vectors(candidates, k + 1)
    )
    (query_count, query_dim, _), (candidate_count, dim, max_squared_norm) = measure(
        queries
    ), measure(candidates)
    if not query_count or not candidate_count:
        return queries.sparkSession.createDataFrame(
            [], RANKED_SCHEMA
        ).withColumnRenamed("id", key)

    dim, segment_rows = max(dim, query_dim), tuning.segment_rows
    positions_df = _compute_curve_positions(
        queries, candidates, dim, max_squared_norm, tuning
    )
    radius = max(
        k + 1,
        _estimate_search_radius(positions_df, queries, candidates, k, dim, tuning),
    )
    segments_df = _pack_curve_segments(
        positions_df.filter("NOT asks"),
        candidates,
        F.floor(F.col("place") / segment_rows),
    )
    # Pack queries into bounded batches, so that many queries at one position are split as in a salted skew join.
    query_batches_df = _pack_curve_segments(
        positions_df.filter("asks"),
        queries,
        F.floor((F.col("place") + F.col("queries_before")) / segment_rows),
    )
    first_segment = F.floor(
        F.greatest(F.col("first") - radius, F.lit(0)) / segment_rows
    )
    last_segment = F.floor(
        F.least(F.col("last") + radius, F.lit(candidate_count - 1)) / segment_rows
    )
    segment_id = F.explode(F.sequence(first_segment, last_segment))
    probes_df = query_batches_df.select(
        "curve", segment_id.alias("part"), F.col("rows").alias("asking")
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(*batch.columns):
                yield _search_top_k(
                    *(pa.RecordBatch.from_struct_array(side.values) for side in sides),
                    k,
                    dim,
                )

    results_df = (
        probes_df.join(segments_df, ["curve", "part"])
        .select("asking", "rows")
        .mapInArrow(search_segments, NEIGHBOURS_SCHEMA)
    )
    return _merge_results(
        results_df, k, query_count * tuning.curves * (2 * radius / segment_rows + 2)
    ).withColumnRenamed("id", key)


def _limit_duplicate_vectors(vectors_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids of each distinct vector.

    Duplicates tie for every query, so only their smallest ids can appear in an exact result.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.sha2(F.col("vector").cast("string"), 256)).orderBy("id")
    )
    return (
        vectors_df.withColumn("number", row_number)
        .filter(F.col("number") <= max_copies)
        .drop("number")
    )


def _collect_sample(vectors_df: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    sample_df = (
        vectors_df.select("id", "vector")
        .orderBy(F.xxhash64("id", F.lit(seed)), "id")
        .limit(size)
    )
    return sample_df.toArrow().combine_chunks().to_batches()[0]


def _compute_curve_positions(
    queries: DataFrame,
    candidates: DataFrame,
    dim: int,
    max_squared_norm: float,
    tuning: SearchConfig,
) -> DataFrame:
    """For each curve and row, count the preceding candidates (`place`) and the preceding queries (`queries_before`)."""

    def project_to_sphere(vectors: pa.Array, is_query: np.ndarray | bool) -> np.ndarray:
        """Scale and add a component so the largest inner product is the smallest distance (Neyshabur and Srebro, 2015)."""
        points = to_matrix(vectors, dim)
        points /= np.sqrt(
            np.where(is_query, np.square(points).sum(axis=1), max_squared_norm)
        )[:, None]
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
        )

    sample = _collect_sample(candidates, tuning.fitting_sample, tuning.seed)
    curves = HilbertCurves.fit(
        project_to_sphere(sample["vector"], False), tuning.curves, tuning.seed
    )

    def compute_curve_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        curve_keys = curves.keys(
            project_to_sphere(vectors, is_query.to_numpy(zero_copy_only=False))
        )
        return unflatten_lists(
            curve_keys.ravel(), tuning.curves * np.arange(len(curve_keys) + 1)
        )

    combined_df = queries.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )
    exploded_keys = F.posexplode(
        F.arrow_udf(compute_curve_keys, "array<long>")("vector", "asks")
    )
    keyed_df = combined_df.select("id", "asks", exploded_keys.alias("curve", "key"))
    is_query = F.col("asks").cast("long")
    spans = OrderedSpans.by_ranges(keyed_df, ["key", "id", "asks"], within=["curve"])
    running_counts_df = spans.with_running_sums(
        place=1 - is_query, queries_before=is_query
    ).rows
    exclusive_counts = {
        "place": F.col("place") - (1 - is_query),
        "queries_before": F.col("queries_before") - is_query,
    }
    return materialize(running_counts_df.withColumns(exclusive_counts).drop("key"))


def _estimate_search_radius(
    positions_df: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dim: int,
    tuning: SearchConfig,
) -> int:
    """Return the radius that covers `tuning.recall` of the sampled queries' true neighbours, each on its closest curve."""
    sample = _collect_sample(queries, tuning.recall_sample, tuning.seed)
    chunk_rows = max(1, SCORES_PER_BATCH // len(sample))

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _search_top_k(sample, batch[start : start + chunk_rows], k, dim)
                for start in range(0, len(batch), chunk_rows)
            ]
            yield _pack_top_k(*_flatten_results(pa.Table.from_batches(results)), k)

    results_df = candidates.mapInArrow(search_brute_force, NEIGHBOURS_SCHEMA)
    scored_df = results_df.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores"))
    ).withColumnRenamed("ids", "id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("scores"), "id")
    )
    ground_truth_df = (
        scored_df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "id")
    )
    sampled_df = positions_df.filter(
        F.col("asks") & F.col("id").isin(sample["id"].to_pylist())
    )
    query_positions_df = sampled_df.select(
        "curve", F.col("id").alias("query_id"), F.col("place").alias("origin")
    )
    # Safe to broadcast: each query of the bounded sample has at most `k` ground truth rows and one position per curve.
    pairs_df = (
        positions_df.filter("NOT asks")
        .join(F.broadcast(ground_truth_df), "id")
        .join(F.broadcast(query_positions_df), ["curve", "query_id"])
    )
    gaps_df = pairs_df.groupBy("query_id", "id").agg(
        F.min(F.abs(F.col("place") - F.col("origin"))).alias("gap")
    )
    return gaps_df.agg(F.ceil(F.percentile("gap", tuning.recall))).first()[0] or 0


def _pack_curve_segments(
    positions_df: DataFrame, vectors_df: DataFrame, segment_id: Column
) -> DataFrame:
    """Pack the vectors of each bounded curve segment into one row, with their `first` and `last` positions."""
    return (
        positions_df.join(vectors_df, "id")
        .groupBy("curve", segment_id.alias("part"))
        .agg(
            F.collect_list(F.struct("id", "vector")).alias("rows"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )


def _search_top_k(
    query_batch: pa.RecordBatch, candidate_batch: pa.RecordBatch, k: int, dim: int
) -> pa.RecordBatch:
    """Return the top `k` rows of `candidate_batch` for each query.

    Rounding in a matrix product depends on an element's position, so the product only builds a shortlist, with a
    tolerance. The shortlist is rescored row by row, so that a pair gets the same score in every batch.
    """
    query_matrix = to_matrix(query_batch["vector"], dim)
    candidate_matrix = to_matrix(candidate_batch["vector"], dim)
    query_ids = query_batch["id"].to_numpy()
    ids = candidate_batch["id"].to_numpy()
    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(is_not_self, query_matrix @ candidate_matrix.T, -np.inf)
    kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max()
    )
    rows, columns = np.nonzero(
        is_not_self & (approx_scores >= (kth_score - tolerance)[:, None])
    )
    return _pack_top_k(
        query_ids[rows],
        ids[columns],
        (query_matrix[rows] * candidate_matrix[columns]).sum(axis=1),
        k,
    )


def _pack_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    top_indices, _ = rank_top_k(query_ids, ids, scores, k)
    offsets = run_offsets(query_ids[top_indices])
    list_columns = {
        "ids": unflatten_lists(ids[top_indices], offsets),
        "scores": unflatten_lists(scores[top_indices], offsets),
    }
    return pa.record_batch(
        {"query_id": query_ids[top_indices[offsets[:-1]]], **list_columns}
    )


def _flatten_results(results: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (ids, offsets), (scores, _) = (
        flatten_lists(results[name].combine_chunks()) for name in ("ids", "scores")
    )
    return np.repeat(results["query_id"].to_numpy(), np.diff(offsets)), ids, scores


def _merge_results(results_df: DataFrame, k: int, estimated_rows: float) -> DataFrame:
    """Merge the results of all curves into each query's top `k`. `estimated_rows` is the approximate size of `results_df`."""

    def rank_group(group: pa.Table) -> pa.Table:
        query_ids, ids, scores = _flatten_results(group)
        top_indices, ranks = rank_top_k(query_ids, ids, scores, k)
        return pa.table(
            {
                "query_id": query_ids[top_indices],
                "rank": ranks,
                "id": ids[top_indices],
                "score": scores[top_indices],
            }
        )

    group_id = F.pmod(
        F.xxhash64("query_id"),
        F.lit(compute_group_count(results_df, k * estimated_rows, RESULTS_PER_GROUP)),
    )
    return (
        results_df.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(rank_group, RANKED_SCHEMA)
    )
