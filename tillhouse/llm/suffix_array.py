"""In-memory steps of repeated-substring detection: window minimizers and suffix-array longest previous factors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import GOLDEN_RATIO_64, concat_ranges, run_offsets, mix64

# Number of windows hashed per chunk, sized to fit in the CPU cache.
SCAN_CHUNK_SIZE = 2**15


class AnchoredRuns(NamedTuple):
    """Runs of `count` consecutive windows that belong to the same text and share an anchor (minimizer hash)."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> AnchoredRuns:
        """Return the runs selected by an index array or boolean mask."""
        return AnchoredRuns(*(field[selection] for field in self))


def hash_windows(
    data: np.ndarray, width: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the `width`-byte windows at `starts`. At least seven bytes of padding must follow the last window."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    if width < 8:
        return (words[starts] & np.uint64(256**width - 1)) * GOLDEN_RATIO_64
    hashes = words[width - 8 :][starts] * GOLDEN_RATIO_64
    for offset in range(0, width - 8, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset:][starts]
        hashes *= GOLDEN_RATIO_64
    return hashes


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> AnchoredRuns:
    """Group all `length`-byte windows within the texts into short runs that share a minimizer.

    The minimizer is the minimum hash of the window's half-length substrings (Schleimer, Wilkerson and Aiken, 2003).
    It depends only on the window, so equal windows have equal anchors. Seven bytes of padding must follow the texts.
    """
    width = (length + 1) // 2
    num_substrings = length - width + 1
    num_windows = offsets[-1] - length + 1
    starts = [np.zeros(0, int)]
    anchors = [np.zeros(0, np.uint64)]
    boundaries = np.unique(np.concatenate([offsets, offsets - length + 1]))
    for chunk_start in range(0, num_windows, SCAN_CHUNK_SIZE):
        chunk_end = min(chunk_start + SCAN_CHUNK_SIZE, num_windows)
        min_hashes = hash_windows(
            data, width, slice(chunk_start, chunk_end + num_substrings - 1)
        )
        span = 1
        while step := min(span, num_substrings - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        changes = np.append(True, min_hashes[1:] != min_hashes[:-1])
        changes[
            boundaries[slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        changes = np.flatnonzero(changes)
        starts.append(chunk_start + changes)
        anchors.append(mix64(min_hashes[changes]))

    starts = np.concatenate(starts)
    runs = AnchoredRuns(
        starts, np.diff(starts, append=num_windows), np.concatenate(anchors)
    )
    runs = runs.take(
        starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    )
    # Split runs longer than `num_substrings` windows, which only occur in periodic text.
    num_parts = -(-runs.count // num_substrings)
    part_offsets = num_substrings * concat_ranges(0, num_parts)
    start, count, anchor = (np.repeat(field, num_parts) for field in runs)
    return AnchoredRuns(
        start + part_offsets, np.minimum(count - part_offsets, num_substrings), anchor
    )


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier suffix, or 0 if below `min_length`.

    Each suffix is the `lengths` bytes at `starts`, and an earlier suffix is one with a smaller position. The longest
    match is with the nearest earlier suffix on either side in suffix array order (Crochemore and Ilie, 2008).
    """
    width = int(lengths.max()) + 1
    suffixes = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    suffixes &= (255 * np.tri(width, width + 4, -1, np.uint8)).take(lengths, axis=0)
    # Append the length to each zero-padded suffix so it sorts before longer suffixes that continue with zero bytes.
    suffixes[:, width:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(suffixes.view(f"V{width + 4}").ravel(), kind="stable")

    suffixes = suffixes.take(order, axis=0)
    lengths = lengths[order]
    positions = positions[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    prev_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _match_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[
        ::-1
    ]
    factors = np.empty(len(order), int)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def encode_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `positions` as the starts and lengths of runs of consecutive integers."""
    offsets = run_offsets(positions - np.arange(len(positions)))
    return positions[offsets[:-1]], np.diff(offsets)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding one of smaller position, using vectorized pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.append(0, lcp)
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        prev = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[prev]),
            pointers[prev],
        )
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
