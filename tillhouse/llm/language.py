"""Span-level language identification.

Training counts the scripts and character trigrams of all labelled texts in Spark. A word's candidate languages are
those written in its script, and each candidate is scored by the word's trigrams. Viterbi decoding then assigns a
language to every word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TillhouseError
from tillhouse.llm.arrays import (
    unflatten_lists,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_slices,
)
from tillhouse.llm.frames import (
    CELL_SCHEMA,
    to_sparse_cells,
    sliced_udf,
    sum_cells,
    sanitize_text,
)
from tillhouse.llm.scripts import SCRIPTS, Words, build_script_table

UNDETERMINED = "und"
HASH_BITS = 16
# The model takes 256 KiB per language; this limit keeps it small enough to ship with a task.
MAX_LANGUAGES = 256
# A language is considered to use a script if at least this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight of the distribution pooled over all languages, so that unseen trigrams favour no language.
POOLED_SHARE = 0.01
# Per-word penalties in nats: the cap for a language that uses the word's script, and the cost for one that does not.
WORD_EVIDENCE, RULED_OUT = 6.0, 1000.0
SWITCH_PENALTY = 15.0
WORD_SLICE_BYTES = 1 << 18
# Viterbi decodes texts in batches of about this many bytes, divided by the number of languages.
VITERBI_SLICE_BYTES = 32 << 20
RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Language identification model with trigram log probabilities and allowed scripts per language, sorted by name."""

    languages: tuple[str, ...]
    trigram_scores: np.ndarray
    written_in: np.ndarray
    scripts: np.ndarray

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of the text's primary `lang`, a `score` from 0 to 1, and its `spans` in code points.

        The primary language is the one with the most letters, with ties broken by sort order. The score is its
        fraction of the letters times the confidence that its spans belong to no other language. The result is `und`
        with score 0 if the text is null or has no letters, or if the model has no languages. Texts are never truncated.
        """
        size = VITERBI_SLICE_BYTES // max(4, len(self.languages))
        return sliced_udf(
            lambda texts: self._identify(texts, switch_penalty), RESULT_SCHEMA, size
        )(sanitize_text(text))

    def _identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        word_counts, starts, ends, scores = (
            np.concatenate(parts, axis=-1)
            for parts in zip(
                *map(self._word_scores, iter_slices(texts, WORD_SLICE_BYTES))
            )
        )
        offsets = lengths_to_offsets(word_counts)
        span_offsets, states = viterbi_decode(scores, offsets, switch_penalty)
        text_ids = np.searchsorted(offsets, span_offsets[:-1], "right") - 1
        letter_counts = np.zeros((len(texts), 1 + len(self.languages)))
        np.add.at(
            letter_counts,
            (text_ids, 1 + states),
            segment_sums(ends - starts, span_offsets),
        )
        primary = letter_counts.argmax(axis=1)

        log_ratios = np.zeros((len(texts), len(self.languages)))
        is_primary = 1 + states == primary[text_ids]
        span_scores = segment_sums(scores, span_offsets).T[is_primary]
        np.add.at(
            log_ratios,
            text_ids[is_primary],
            span_scores
            - span_scores[np.arange(is_primary.sum()), states[is_primary], None],
        )
        confidence = 1 / np.maximum(np.exp(np.minimum(log_ratios, 50)).sum(axis=1), 1)

        labels = pa.array([UNDETERMINED, *self.languages])
        spans = to_struct_array(
            lang=labels.take(1 + states),
            start=starts[span_offsets[:-1]],
            end=ends[span_offsets[1:] - 1],
        )
        text_spans = unflatten_lists(
            spans, lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        )
        return to_struct_array(
            lang=labels.take(primary),
            score=_normalize_counts(letter_counts).max(axis=1) * confidence,
            spans=text_spans,
        )

    def _word_scores(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the word count per text, the word start and end offsets, and a language-by-word score matrix."""
        words = Words.of(
            texts if self.languages else pa.repeat("", len(texts)),
            self.scripts,
            HASH_BITS,
        )
        scores = segment_sums(
            self.trigram_scores.take(words.trigrams, axis=1),
            lengths_to_offsets(words.end - words.start),
        )
        is_candidate = self.written_in.take(words.script, axis=1)
        best_scores = np.where(is_candidate, scores, -np.inf).max(
            axis=0, initial=-np.inf
        )
        scores = np.where(
            is_candidate, np.maximum(scores - best_scores, -WORD_EVIDENCE), -RULED_OUT
        )
        return np.diff(words.text_offsets), words.start, words.end, scores


def train_identifier(
    docs: DataFrame, *, text: str = "text", label: str = "lang"
) -> LanguageIdentifier:
    """Train an identifier on the full text of every row with a non-null label. Rows are not deduplicated."""
    labelled_df = docs.select(
        sanitize_text(text).alias("text"), F.col(label).cast("string").alias("label")
    ).dropna()
    languages = sorted(
        row.label
        for row in labelled_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise TillhouseError(
            f"{label} has more than {MAX_LANGUAGES} values, so it hardly names languages"
        )
    script_table = build_script_table()
    width = SCRIPTS + 2**HASH_BITS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), width))
        for batch in batches:
            for language in batch["label"].unique():
                language_counts = counts[languages.index(language.as_py())]
                for chunk in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], language)),
                    WORD_SLICE_BYTES,
                ):
                    words = Words.of(chunk, script_table, HASH_BITS)
                    language_counts[:SCRIPTS] += np.bincount(
                        words.script, minlength=SCRIPTS
                    )
                    language_counts[SCRIPTS:] += np.bincount(
                        words.trigrams, minlength=2**HASH_BITS
                    )
        yield to_sparse_cells(counts)

    counts = sum_cells(
        labelled_df.mapInArrow(count_features, CELL_SCHEMA), len(languages) * width
    ).reshape(-1, width)
    script_shares = _normalize_counts(counts[:, :SCRIPTS])
    trigram_counts = counts[:, SCRIPTS:]
    written_in = script_shares >= MIN_SCRIPT_SHARE
    # If no language uses a script, allow all languages for it.
    written_in |= ~written_in.any(axis=0)
    smoothed = (1 - POOLED_SHARE) * _normalize_counts(
        trigram_counts
    ) + POOLED_SHARE * _normalize_counts(trigram_counts.sum(axis=0) + 1)
    return LanguageIdentifier(
        tuple(languages), np.log(smoothed).astype(np.float32), written_in, script_table
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on a batch of texts. Return the sorted word offsets of all spans and each span's state.

    `scores` has one row per state and one column per word. Texts are processed in descending length order, so those
    still active at each step form a contiguous slice. Ties favour staying in the current state over switching.
    """
    lengths, num_words = np.diff(offsets), offsets[-1]
    if not num_words:
        return np.zeros(1, int), np.zeros(0, int)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        length_ranks, lengths
    )
    # Each state's path score relative to the best state after each word.
    trellis = np.empty_like(scores)
    trellis[:, packed_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    trellis = trellis.take(packed_indices, axis=1)

    # Backtrack from the end of each text. A span starts at the latest switch into its state, or at the first word.
    is_first = np.zeros(num_words, bool)
    is_first[offsets[:-1][lengths > 0]] = True
    switches = np.flatnonzero(is_first | np.roll(trellis < -penalty, 1, axis=1))
    starts = []
    states = []
    last_words = offsets[1:][lengths > 0] - 1
    while len(last_words):
        states.append(trellis[:, last_words].argmax(axis=0))
        starts.append(
            switches[
                np.searchsorted(switches, states[-1] * num_words + last_words, "right")
                - 1
            ]
            % num_words
        )
        last_words = starts[-1][~is_first[starts[-1]]] - 1
    starts = np.concatenate(starts)
    states = np.concatenate(states)
    return np.append(np.sort(starts), num_words), states[np.argsort(starts)]


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
