"""Unigram baseline for language models: scores each text's probability using only exact word counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    compute_corpus_size,
    compute_corpus_totals,
    assign_blocks,
    pack_counts,
    compute_section_sizes,
    packed_counts_schema,
)
from tillhouse.llm.frames import sanitize_text

SUMS_SCHEMA = "n_tokens long, n_known long, log_counts double"


def compute_baseline_scores(
    docs: DataFrame,
    train_condition: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row of `docs`.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token; a null text has
    only that token. Tokens are counted over all rows where `train_condition` is true, including duplicate rows.
    `base_score` is the sum of the tokens' log10 probabilities, with additive `smoothing` applied to every count and to
    one out-of-vocabulary token. `block_bytes` and `fan_in` bound task memory and do not affect the result.
    """
    is_train = F.coalesce(train_condition, F.lit(False)).alias("learns")
    texts = docs.select(
        F.col(key).alias("id"), sanitize_text(text).alias("text"), is_train
    )
    blocks, num_shards = assign_blocks(texts, block_bytes)
    section_sizes = compute_section_sizes(num_shards, fan_in)

    def count_words(block: pa.Table) -> pa.Table:
        vocab, token_ids, offsets = _tokenize(block["text"])
        # Emit words found only in non-training rows with a zero count, so the block still gets their corpus totals.
        counts = np.bincount(
            token_ids, np.repeat(block["learns"].to_numpy(), np.diff(offsets))
        )
        return pack_counts(
            block["block"][0].as_py(), hash_strings(vocab) % num_shards, vocab, counts
        )

    def sum_log_counts(block: pa.Table, totals: pa.Table) -> pa.Table:
        vocab, token_ids, offsets = _tokenize(block["text"])
        indices = pc.index_in(vocab, totals["keys"].combine_chunks().flatten())
        counts = (
            totals["counts"]
            .combine_chunks()
            .flatten()
            .take(indices)
            .fill_null(0)
            .to_numpy()
        )
        is_known = (counts > 0)[token_ids]
        log_counts = np.log10(counts + smoothing)[token_ids]
        sums = [
            np.diff(offsets),
            segment_sums(is_known, offsets),
            segment_sums(log_counts, offsets),
        ]
        return pa.table(
            [block["id"], *sums], names=["id", "n_tokens", "n_known", "log_counts"]
        )

    block_counts = blocks.groupBy("block").applyInArrow(
        count_words, packed_counts_schema("string")
    )
    cogrouped = blocks.groupBy("block").cogroup(
        compute_corpus_totals(block_counts, section_sizes, at_least=1).groupBy("block")
    )
    sums = cogrouped.applyInArrow(
        sum_log_counts,
        f"id {texts.schema['id'].dataType.simpleString()}, {SUMS_SCHEMA}",
    )
    size = F.col("size")
    return sums.withColumn(
        "size",
        compute_corpus_size(block_counts, section_sizes).select(F.struct("*")).scalar(),
    ).select(
        F.col("id").alias(key),
        "n_tokens",
        "n_known",
        size.total.alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * F.log10(size.total + smoothing * (size.distinct + 1))
        ).alias("base_score"),
    )


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and each text's offset. The end-of-text token is ''."""
    words, offsets = split_words(pc.ascii_lower(texts.combine_chunks()))
    words = words.dictionary_encode()
    vocab = pa.concat_arrays([words.dictionary, pa.array([""], words.dictionary.type)])
    token_ids = np.insert(words.indices.to_numpy(), offsets[1:], len(vocab) - 1)
    return vocab, token_ids, lengths_to_offsets(np.diff(offsets) + 1)
