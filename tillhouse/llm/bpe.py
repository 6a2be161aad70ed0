"""Byte-level BPE encoding and decoding, with the corpus's frequent words looked up instead of merged.

Spark counts the words of the corpus. The most frequent are merged once and compiled into a transducer, whose file
every executor memory-maps. All other words go through exact BPE merging, so the lexicon never changes a result.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    unflatten_lists,
    iter_chunks,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from tillhouse.llm.frames import SLICE_BYTES, sliced_udf, sanitize_text
from tillhouse.llm.lexicon import Lexicon
from tillhouse.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary, read_vocabulary
from tillhouse.session import materialize, new_scratch_path
from tillhouse.warehouse.folder import HadoopFolder

MAX_LEXICON_WORDS = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """Column functions that convert between text and token ids. They need no shuffle and touch no other column.

    Null and empty texts encode to no ids, and a null id array decodes to the empty string. Encoding is deterministic
    and never truncates. A special token's string in a text is encoded as that token.
    """

    vocabulary: Vocabulary
    lexicon_name: str

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an array of token ids."""
        return sliced_udf(self._ids, "array<int>")(sanitize_text(text))

    def encode_packed(self, text: Column | str) -> Column:
        """Encode a text column as binary-packed `vocabulary.id_type` ids, which Spark stores and shuffles much faster."""
        return sliced_udf(
            lambda texts: self.vocabulary.pack(self._ids(texts)), "binary"
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens. Null and unknown ids are skipped."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy() + 1
            )
            chunks = iter_chunks(offsets, SLICE_BYTES // 4)
            return pa.concat_arrays(
                [self.vocabulary.decode(id_lists[start:end]) for start, end in chunks]
            )

        return F.arrow_udf(decode_batch, "string")(ids)

    def _ids(self, texts: pa.Array) -> pa.Array:
        return encode_texts(
            texts, self.vocabulary, Lexicon.map_file(SparkFiles.get(self.lexicon_name))
        )


def build_tokenizer(
    docs_df: DataFrame,
    text: str = "text",
    *,
    file: str | None = None,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> Tokenizer:
    """Build a tokenizer from the vocabulary in `file`, optimised for the frequent words of `docs_df`, which may be empty.

    The lexicon has at most `lexicon_words` words of at most `SHORT_WORD_BYTES` bytes. Its file is written to shared
    storage so that executors added later can fetch it too.
    """
    vocabulary = read_vocabulary(file)
    words = find_frequent_words(
        docs_df.select(sanitize_text(text)), vocabulary, lexicon_words
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    folder = new_scratch_path(docs_df.sparkSession, "lexicon")
    HadoopFolder(docs_df.sparkSession, folder).write_bytes(
        file_name, compile_lexicon(vocabulary, words).to_bytes()
    )
    docs_df.sparkSession.sparkContext.addFile(f"{folder}/{file_name}")
    return Tokenizer(vocabulary, file_name)


def find_frequent_words(
    texts_df: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Array:
    """Return up to `max_words` of the most frequent short words in a DataFrame with a single text column.

    Each task builds a Misra-Gries summary of `max_words` words from its partition, and Spark sums the summaries.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts: list[pa.Table] = []
        for batch in batches:
            for chunk in iter_slices(batch.column(0), SLICE_BYTES):
                word_counts = pa.table(
                    vocabulary.split(chunk)[0].value_counts().flatten(),
                    names=["word", "uses"],
                )
                partial_counts.append(
                    word_counts.filter(
                        pc.binary_length(pc.field("word")) <= SHORT_WORD_BYTES
                    )
                )
                if sum(map(len, partial_counts)) > 8 * max_words:
                    partial_counts = [_merge_heavy_hitters(partial_counts, max_words)]
        if partial_counts:
            yield from _merge_heavy_hitters(partial_counts, max_words).cast(
                pa.schema({"word": pa.binary(), "uses": pa.int64()})
            ).to_batches()

    totals_df = (
        texts_df.mapInArrow(summarise_partition, "word binary, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Derive the frequency cutoff from a histogram, so no single task has to merge the top words of every partition.
    totals_df = materialize(totals_df)
    histogram = (
        totals_df.groupBy("uses").count().orderBy(F.desc("uses")).take(max_words)
    )
    valid_cutoffs = [
        frequency
        for (frequency, _), cumulative in zip(
            histogram, accumulate(num_words for _, num_words in histogram)
        )
        if cumulative <= max_words
    ]
    top_words = totals_df.filter(
        F.col("uses") >= min(valid_cutoffs, default=math.inf)
    ).toArrow()
    return top_words.sort_by([("uses", "descending"), ("word", "ascending")])[
        "word"
    ].combine_chunks()


def compile_lexicon(vocabulary: Vocabulary, words: pa.Array) -> Lexicon:
    """Compile a lexicon from distinct `words` and the vocabulary's special tokens."""
    special_tokens = pa.array(
        [token.encode() for token in vocabulary.specials], words.type
    )
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.specials.values()], pa.list_(pa.int32())
    )
    words = words.filter(pc.invert(pc.is_in(words, special_tokens)))
    ids = pa.concat_arrays([vocabulary.merge(words), special_ids])
    return Lexicon.compile(pa.concat_arrays([words, special_tokens]), ids)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> pa.Array:
    """Encode each text as token ids. Each distinct word is looked up once, and BPE-merged only on a lexicon miss."""
    words, text_offsets = vocabulary.split(texts)
    words = words.dictionary_encode()
    is_known, known_ids = lexicon.look_up(words.dictionary)
    ids, offsets = flatten_lists(
        pa.concat_arrays(
            [known_ids, vocabulary.merge(words.dictionary.filter(~is_known))]
        )
    )
    entry_indices = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )[words.indices.to_numpy()]
    lengths = np.diff(offsets)[entry_indices]
    return unflatten_lists(
        ids[concat_ranges(offsets[entry_indices], lengths)],
        lengths_to_offsets(lengths)[text_offsets],
    )


def _merge_heavy_hitters(partial_counts: list[pa.Table], max_words: int) -> pa.Table:
    """Merge word counts into a Misra-Gries summary, decrementing all counts until at most `max_words` words remain."""
    merged = pa.concat_tables(partial_counts)
    words = merged["word"].combine_chunks().dictionary_encode()
    counts = np.bincount(words.indices.to_numpy(), merged["uses"].to_numpy()).astype(
        np.int64
    )
    if len(counts) > max_words:
        counts -= np.partition(counts, -max_words - 1)[-max_words - 1]
    return pa.table({"word": words.dictionary, "uses": counts}).filter(counts > 0)
