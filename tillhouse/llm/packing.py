"""Build training batches with minimal padding, using optimal length buckets and a per-batch token budget.

Spark computes a histogram of sequence lengths, which has at most `max_length` entries, and dynamic programming over
it selects the bucket lengths. Sequences are then numbered within each bucket using balanced range partitions to avoid
skew: even a bucket holding most of the corpus is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.bpe import Tokenizer, build_tokenizer
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.session import materialize

MAX_LENGTH = 2048
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_texts(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: Tokenizer | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return one row per sequence: `key`, `piece`, `n_tokens`, `padded_length`, `batch_id`, `slot` and `token_ids`.

    Each text is split into pieces of `max_length` tokens plus a remainder, so nothing is truncated. A null or empty
    text yields one empty sequence that is not assigned to a batch. `token_ids` holds the unpadded ids as binary,
    encoded in the vocabulary's `id_type`. Rows with null or duplicate keys are packed like any other row. Only the
    `key` and `text` columns are read.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError(
            "the token budget must hold at least one sequence of the greatest length"
        )
    tokenizer = tokenizer or build_tokenizer(docs, text)
    id_bytes = tokenizer.vocabulary.id_type.itemsize
    encoded_df = docs.select(
        F.col(key).alias("id"), tokenizer.encode_packed(text).alias("ids")
    )
    last_piece = F.floor(
        F.greatest(F.octet_length("ids") - 1, F.lit(0)) / (id_bytes * max_length)
    ).cast("int")
    ids = F.substring(
        "ids", F.col("piece") * id_bytes * max_length + 1, F.lit(id_bytes * max_length)
    )
    pieces_df = encoded_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).withColumn("ids", ids)
    # Materialize the row id before anything depends on it, so that a task retry cannot change it.
    new_columns = {
        "n_tokens": (F.octet_length("ids") / id_bytes).cast("int"),
        "row": F.monotonically_increasing_id(),
    }
    sequences_df = materialize(pieces_df.withColumns(new_columns))

    non_empty_df = sequences_df.drop("ids").filter(F.col("n_tokens") > 0)
    slots_df = assign_batches(
        non_empty_df, ["id", "piece", "row"], buckets, token_budget
    ).drop("id", "piece", "n_tokens")
    packed_df = sequences_df.withColumnRenamed("ids", "token_ids").join(
        slots_df.hint("shuffle_hash"), "row", "left"
    )
    return packed_df.select(
        F.col("id").alias(key),
        "piece",
        "n_tokens",
        "padded_length",
        "batch_id",
        "slot",
        "token_ids",
    )


def assign_batches(
    sequences_df: DataFrame, order_by: list[str], buckets: int, token_budget: int
) -> DataFrame:
    """Add `padded_length`, `batch_id` and `slot` to rows whose `n_tokens` is between 1 and `token_budget`.

    Batches are filled in `order_by` order, which must have no ties. Only the last batch of a bucket can be partial.
    """
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    lengths = optimal_bucket_lengths(histogram, buckets)
    sizes = np.bincount(
        np.searchsorted(lengths, list(histogram)),
        list(histogram.values()),
        len(lengths),
    ).astype(int)
    batch_offsets = lengths_to_offsets(
        -(-sizes // (token_budget // np.array(lengths, int)))
    ).tolist()

    bucket = sum(
        ((F.col("n_tokens") > length).cast("int") for length in lengths), F.lit(0)
    )
    ordered = OrderedSpans.by_ranges(
        sequences_df.withColumn("bucket", bucket), order_by, within=["bucket"]
    )
    padded_length = F.get(F.lit(lengths).cast("array<int>"), "bucket")
    row_index = F.col("number") - 1
    batch_size = F.floor(token_budget / padded_length)
    batch_columns = {
        "padded_length": padded_length,
        "batch_id": F.get(F.lit(batch_offsets), "bucket")
        + F.call_function("div", row_index, batch_size),
        "slot": (row_index % batch_size).cast("int"),
    }
    return (
        ordered.with_running_sums(number=F.lit(1))
        .rows.withColumns(batch_columns)
        .drop("bucket", "number")
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending lengths that minimize the total padding up to each sequence's bucket."""
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    cumsum = lengths_to_offsets(np.array([histogram[length] for length in lengths]))
    # `cost[b, n]` is the minimum padded size of the `n` shortest lengths in `b` buckets; the last begins at `start`.
    cost = np.full((buckets + 1, len(cumsum)), np.inf)
    start = np.zeros((buckets + 1, len(cumsum)), int)
    cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (cumsum[end] - cumsum[:end])
        cost[1:, end], start[1:, end] = split_costs.min(axis=1), split_costs.argmin(
            axis=1
        )
    bucket_lengths, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bucket_lengths.insert(0, lengths[end - 1])
        end = start[bucket, end]
    return bucket_lengths


def build_padded_batches(sequences_df: DataFrame, pad_id: bytes) -> DataFrame:
    """Aggregate `pack_texts` output to one row per batch, with `lengths` and a `token_ids` matrix padded with `pad_id`.

    No batch exceeds the token budget.
    """
    padded_ids = F.rpad(
        "token_ids", F.col("padded_length") * len(pad_id), F.lit(pad_id)
    )
    rows = F.sort_array(
        F.collect_list(
            F.struct("slot", "n_tokens", padded_ids.cast("string").alias("ids"))
        )
    )
    batches = sequences_df.filter(F.col("batch_id").isNotNull()).groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(
        rows.n_tokens.alias("lengths"),
        F.array_join(rows.ids, "").cast("binary").alias("token_ids"),
    )
