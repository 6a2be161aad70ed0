"""Exact substring deduplication across documents, using suffix arrays and longest previous factors.

A single suffix array over the corpus would require shuffling every position. Since equal windows have equal anchors,
the array can instead be partitioned by anchor, and anchors that occur only once can be skipped:

1. Each block of documents counts its anchors, and the counts are aggregated to find those repeated in the corpus.
2. Each block sends the excerpts around those anchors to the anchor's shard.
3. Each shard sorts the suffixes of its excerpts and reports the windows covered by their longest previous factor.
4. Each block merges these matches into spans.

Hashes are only used for partitioning; matches are verified on the bytes. To limit skew, the windows of a hot anchor are
deduplicated within each block and routed individually, so boilerplate in any number of documents adds at most one short
excerpt per block and window to a shard. With very many blocks, excerpts are first deduplicated within each section of
blocks, which lowers the bound to one per section.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.arrays import (
    iter_chunks,
    flatten_strings,
    unflatten_strings,
    iter_groups,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    group_by_section,
    compute_corpus_totals,
    assign_blocks,
    pack_counts,
    compute_section_sizes,
    packed_counts_schema,
)
from tillhouse.llm.frames import replace_spans
from tillhouse.llm.suffix_array import (
    AnchoredRuns,
    find_anchored_runs,
    encode_runs,
    longest_previous_factors,
    hash_windows,
)

MIN_LENGTH = 50
# An anchor with more runs than this in the corpus is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 2048
SUFFIXES_PER_BATCH = 2**14
WINDOWS_PER_BATCH = 2**19
MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "excerpts": pa.binary(),
        "findings": pa.binary(),
    }
)
SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
# Sentinel `like` value for a confirmed match. Any other match applies only if the window at `like` is repeated.
CONFIRMED_REPEAT = -1


def cut_repeats(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Add `removed`, the maximal byte spans from `find_repeated_spans`, and `kept`, the remaining bytes.

    Existing columns with these names are replaced. `kept` is empty for null text. A span may split a multi-byte character.
    """
    with_spans = find_repeated_spans(
        docs.drop("removed", "kept"),
        key=key,
        text=text,
        whole_characters=False,
        **options,
    )
    remaining_bytes = replace_spans(
        F.coalesce(with_spans.row[text], F.lit("")), with_spans.spans
    )
    return with_spans.select(
        "row.*", with_spans.spans.alias("removed"), remaining_bytes.alias("kept")
    )


def remove_repeats(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Remove the spans detected by `find_repeated_spans`, preserving characters that are only partly repeated.

    No rows are dropped: a fully duplicated text becomes empty, and a null text stays null.
    """
    with_spans = find_repeated_spans(
        docs, key=key, text=text, whole_characters=True, **options
    )
    remaining_text = replace_spans(with_spans.row[text], with_spans.spans).cast(
        "string"
    )
    return with_spans.select(
        with_spans.row.withField(text, remaining_text).alias("row")
    ).select("row.*")


def find_repeated_spans(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row as a `row` struct with the `spans` covered by `min_length`-byte windows seen in an earlier document.

    Documents are ordered by integer `key`, nulls last. Repeats within a text or between rows with the same key are
    ignored, so duplicate rows get identical results. Null and short texts have no spans, and texts are never truncated.
    `block_bytes`, `crowd` (the hot anchor threshold) and `fan_in` bound task memory and do not affect the result.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    sort_key = F.coalesce(F.col(key).cast("long"), F.lit(np.iinfo(np.int64).max))
    row_without_text = F.struct("*").withField(text, F.lit(None).cast("string"))
    texts = docs.select(
        sort_key.alias("id"),
        F.col(text).cast("binary").alias("text"),
        row_without_text.alias("row"),
    )
    blocks, num_shards = assign_blocks(texts, block_bytes)
    search = _RepeatSearch(min_length, whole_characters, crowd, num_shards)
    by_block = blocks.groupBy("block")

    anchor_counts = by_block.applyInArrow(
        lambda rows: search.tally(rows), packed_counts_schema("int")
    )
    section_sizes = compute_section_sizes(num_shards, fan_in)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    messages = by_block.cogroup(
        compute_corpus_totals(anchor_counts, section_sizes, at_least=2).groupBy("block")
    ).applyInArrow(lambda rows, totals: search.send(rows, totals), message_schema)
    for size in section_sizes:
        messages = group_by_section(messages, size).applyInArrow(
            lambda rows: search.sift(rows), message_schema
        )
    matches = messages.groupBy("shard").applyInArrow(
        lambda rows: search.judge(rows), "block long, findings binary"
    )
    with_spans = by_block.cogroup(matches.groupBy("block")).applyInArrow(
        lambda rows, shard_results: search.mark(rows, shard_results),
        StructType(
            [
                texts.schema["row"],
                texts.schema["text"],
                *StructType.fromDDL(SPANS_SCHEMA),
            ]
        ),
    )
    return with_spans.select(
        with_spans.row.withField(text, with_spans.text.cast("string")).alias("row"),
        "spans",
    )


class _Block:
    """A block's texts concatenated in key order. The order is deterministic, so byte positions match across passes."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number, self.ids = rows["block"][0].as_py(), self.rows["id"].to_numpy()
        data, self.offsets = flatten_strings(self.rows["text"].combine_chunks())
        self.data = np.pad(data, (0, 8))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, runs: AnchoredRuns, window_length: int) -> pa.Table:
        sizes = runs.count + window_length - 1
        content = unflatten_strings(
            self.data[concat_ranges(runs.start, sizes)], lengths_to_offsets(sizes)
        )
        ids = self.ids[self.rows_at(runs.start)]
        return pa.table(
            {
                "anchor": runs.anchor.astype(np.int32),
                "id": ids,
                "start": runs.start,
                "bytes": content,
            }
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """The stages of the search. Each processes one block, one shard or one group within a section."""

    length: int
    whole_characters: bool
    crowd: int
    shards: int

    def tally(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        anchors, counts = np.unique(self._runs(block).anchor, return_counts=True)
        return pack_counts(
            block.number, anchors >> 32, pa.array(anchors.astype(np.int32)), counts
        )

    def send(self, rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = _Block(rows)
        runs = self._runs(block)
        anchor_counts = _lookup_anchor_counts(runs.anchor, totals)
        unique_runs, local_matches = self._thin_out(
            block, runs.take(anchor_counts > self.crowd)
        )
        runs = AnchoredRuns(
            *map(
                np.concatenate,
                zip(
                    runs.take((anchor_counts > 0) & (anchor_counts <= self.crowd)),
                    *unique_runs,
                ),
            )
        )
        messages = [
            {
                "shard": shard,
                "block": block.number,
                "excerpts": _serialize_table(
                    block.excerpts(runs.take(indices), self.length)
                ),
            }
            for shard, indices in iter_groups(runs.anchor >> 32)
        ]
        # Matches resolved within the block pass through a shard without being deserialized.
        messages += [
            {
                "shard": block.number,
                "block": block.number,
                "findings": _serialize_table(matches),
            }
            for matches in local_matches
        ]
        return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)

    def sift(self, messages: pa.Table) -> pa.Table:
        """Resolve excerpts that are fully duplicated within a section. Each window's first occurrence is forwarded."""
        passthrough = messages.select(MESSAGE_SCHEMA.names).filter(
            pc.field("findings").is_valid()
        )
        messages = messages.select(["shard", "block", "excerpts"]).drop_null()
        if not len(messages):
            return passthrough
        excerpts, excerpt_idx, starts, counts = self._search(messages)
        is_full_match = (
            counts + self.length - 1
            == pc.binary_length(excerpts["bytes"]).to_numpy()[excerpt_idx]
        )
        excerpt_idx, starts, counts = (
            excerpt_idx[is_full_match],
            starts[is_full_match],
            counts[is_full_match],
        )
        message_idx = excerpts["parcel"].to_numpy()
        headers = messages.drop_columns("excerpts").to_pylist()
        unresolved_idx, excerpts = np.delete(
            np.arange(len(excerpts)), excerpt_idx
        ), excerpts.drop_columns("parcel")
        forwarded = [
            headers[i]
            | {"excerpts": _serialize_table(excerpts.take(unresolved_idx[indices]))}
            for i, indices in iter_groups(message_idx[unresolved_idx])
        ]
        resolved = [
            {
                "shard": block,
                "block": block,
                "findings": _serialize_table(
                    _build_matches_table(starts[indices], counts[indices])
                ),
            }
            for block, indices in iter_groups(
                messages["block"].to_numpy()[message_idx[excerpt_idx]]
            )
        ]
        return pa.concat_tables(
            [
                passthrough,
                pa.Table.from_pylist(forwarded + resolved, passthrough.schema),
            ]
        )

    def judge(self, messages: pa.Table) -> pa.Table:
        passthrough = messages.select(["block", "findings"]).drop_null()
        messages = messages.select(["block", "excerpts"]).drop_null()
        if not len(messages):
            return passthrough
        excerpts, excerpt_idx, starts, counts = self._search(messages)
        resolved = [
            {
                "block": block,
                "findings": _serialize_table(
                    _build_matches_table(starts[indices], counts[indices])
                ),
            }
            for block, indices in iter_groups(
                messages["block"].to_numpy()[excerpts["parcel"].to_numpy()[excerpt_idx]]
            )
        ]
        return pa.concat_tables(
            [passthrough, pa.Table.from_pylist(resolved, passthrough.schema)]
        )

    def mark(self, rows: pa.Table, shard_results: pa.Table) -> pa.Table:
        block, empty = _Block(rows), np.zeros(0, int)
        matches = pa.concat_tables(
            [
                _build_matches_table(empty, empty),
                *_deserialize_tables(shard_results["findings"]),
            ]
        )
        start, count, ref_position = (column.to_numpy() for column in matches.columns)
        is_repeated = np.zeros(len(block.data), bool)
        is_confirmed = ref_position == CONFIRMED_REPEAT
        is_repeated[concat_ranges(start[is_confirmed], count[is_confirmed])] = True
        is_repeated[start[~is_confirmed]] = is_repeated[ref_position[~is_confirmed]]

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        # Runs of one-byte windows can cross text boundaries, so split them there.
        split_points = np.unique(
            block.offsets[is_repeated[block.offsets] & is_repeated[block.offsets - 1]]
        )
        starts, ends = (
            np.union1d(run_starts, split_points),
            np.union1d(run_ends, split_points) + self.length - 1,
        )
        row_idx, is_boundary = block.rows_at(starts), np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        starts, ends, row_idx = (
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
            row_idx[is_boundary[:-1]],
        )
        if self.whole_characters:
            for _ in range(3):
                starts, ends = starts + (block.data[starts] >> 6 == 2), ends - (
                    block.data[ends] >> 6 == 2
                )
            starts, ends, row_idx = (
                values[starts < ends] for values in (starts, ends, row_idx)
            )
        spans = arrays.to_struct_array(
            start=starts - block.offsets[row_idx], end=ends - block.offsets[row_idx]
        )
        spans_by_row = arrays.unflatten_lists(
            spans, lengths_to_offsets(np.bincount(row_idx, minlength=len(block.ids)))
        )
        return block.rows.select(["row", "text"]).append_column("spans", [spans_by_row])

    def _runs(self, block: _Block) -> AnchoredRuns:
        runs = find_anchored_runs(block.data, block.offsets, self.length)
        return runs._replace(anchor=self._addresses(runs.anchor))

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash's upper 32 bits to a shard id and keep the lower 32. A collision only costs an extra excerpt."""
        return ((hashes >> 32) * self.shards >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _thin_out(
        self, block: _Block, hot_runs: AnchoredRuns
    ) -> tuple[list[AnchoredRuns], list[pa.Table]]:
        """Deduplicate a block's hot windows. Return first occurrences as single-window runs, and matches for the rest."""
        unique_runs, local_matches = [], []
        for start, end in iter_chunks(
            lengths_to_offsets(hot_runs.count), WINDOWS_PER_BATCH
        ):
            positions = concat_ranges(
                hot_runs.start[start:end], hot_runs.count[start:end]
            )
            windows = sliding_window_view(block.data, self.length)[positions].ravel()
            window_ids = (
                unflatten_strings(windows, self.length * np.arange(len(positions) + 1))
                .dictionary_encode()
                .indices
            )
            first_positions = positions[
                run_offsets(np.maximum.accumulate(window_ids.to_numpy()))[:-1]
            ]
            routing_keys = self._addresses(
                arrays.mix64(hash_windows(block.data, self.length, first_positions))
            )
            unique_runs.append(
                AnchoredRuns(
                    first_positions, np.ones_like(first_positions), routing_keys
                )
            )
            ref_positions = first_positions[window_ids.to_numpy()]
            is_later = (
                block.ids[block.rows_at(positions)]
                > block.ids[block.rows_at(ref_positions)]
            )
            is_same_key_copy = ~is_later & (positions != ref_positions)
            local_matches += _build_matches_table(
                *encode_runs(positions[is_later])
            ), _build_matches_table(
                positions[is_same_key_copy], 1, ref_positions[is_same_key_copy]
            )
        return unique_runs, local_matches

    def _search(
        self, messages: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpts, with their message index in the `parcel` column, and their `_repeated_windows` results."""
        tables = _deserialize_tables(messages["excerpts"])
        message_idx = np.repeat(np.arange(len(tables)), list(map(len, tables)))
        excerpts = (
            pa.concat_tables(tables)
            .append_column("parcel", [message_idx])
            .sort_by("anchor")
        )
        anchor_offsets = run_offsets(excerpts["anchor"].to_numpy())
        results = []
        for start, end in iter_chunks(
            anchor_offsets, max(1, 4 * SUFFIXES_PER_BATCH // self.length)
        ):
            excerpt_idx, starts, counts = self._repeated_windows(
                excerpts[anchor_offsets[start] : anchor_offsets[end]]
            )
            results.append((anchor_offsets[start] + excerpt_idx, starts, counts))
        return excerpts, *map(np.concatenate, zip(*results))

    def _repeated_windows(
        self, excerpts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpt index, start and count of each run of windows also found in an earlier document's excerpt."""
        data, offsets = flatten_strings(excerpts["bytes"].combine_chunks())
        counts = np.diff(offsets) - self.length + 1
        starts = concat_ranges(offsets[:-1], counts)
        excerpt_idx = arrays.offsets_to_segment_ids(lengths_to_offsets(counts))
        ids = excerpts["id"].to_numpy()[excerpt_idx]
        is_repeated = (
            longest_previous_factors(
                data, starts, offsets[excerpt_idx + 1] - starts, ids, self.length
            )
            > 0
        )
        starts = starts[is_repeated]
        excerpt_idx = excerpt_idx[is_repeated]
        run_bounds = run_offsets(starts + excerpt_idx - np.arange(len(starts)))
        starts = starts[run_bounds[:-1]]
        excerpt_idx = excerpt_idx[run_bounds[:-1]]
        positions = (
            excerpts["start"].to_numpy()[excerpt_idx] + starts - offsets[excerpt_idx]
        )
        return excerpt_idx, positions, np.diff(run_bounds)


def _lookup_anchor_counts(anchors: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return each anchor's corpus-wide count, or 0 if it occurs only once."""
    keys, offsets = arrays.flatten_lists(totals["keys"].combine_chunks())
    repeated_anchors = np.repeat(
        totals["shard"].to_numpy(), np.diff(offsets)
    ) << 32 | keys.view(np.uint32)
    indices = pc.index_in(pa.array(anchors), pa.array(repeated_anchors))
    return (
        totals["counts"]
        .combine_chunks()
        .flatten()
        .take(indices)
        .fill_null(0)
        .to_numpy()
    )


def _build_matches_table(
    start: np.ndarray,
    count: np.ndarray | int,
    ref_position: np.ndarray | int = CONFIRMED_REPEAT,
) -> pa.Table:
    return pa.table(
        list(map(np.array, np.broadcast_arrays(start, count, ref_position))),
        names=["start", "count", "like"],
    )


def _serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, so Spark shuffles many small records as a single row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(payloads: pa.ChunkedArray) -> list[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    ]
