"""Unicode script lookup by code point, and tokenization of texts into single-script words."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillhouse.llm.arrays import to_code_points, flatten_strings, lengths_to_offsets

# Inclusive code point ranges of the major scripts' Unicode blocks. All other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Ids of the scripts above start at 2. A combining mark inherits the script of the preceding letter.
NO_LETTER = 0
OTHER_SCRIPT = 1
SCRIPTS = len(SCRIPT_RANGES) + 2
COMBINING_MARK = 255
# Odd hash multipliers for the previous, current and next letter of a trigram.
TRIGRAM_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    table = np.full(sys.maxunicode + 1, NO_LETTER, np.uint8)
    table[to_code_points(regex.sub(r"\P{L}+", "", all_chars))] = OTHER_SCRIPT
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            table[first : last + 1] *= script_id
    table[to_code_points(regex.sub(r"\P{M}+", "", all_chars))] = COMBINING_MARK
    return table


@dataclass(frozen=True, eq=False)
class Words:
    """The words in a batch of texts: runs of same-script letters, with `start` and `end` code point offsets per text."""

    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray, hash_bits: int) -> Words:
        """Split texts into words and hash one lowercase trigram per letter, zero-padded at word boundaries."""
        code_points = to_code_points(
            flatten_strings(pc.utf8_lower(texts))[0].tobytes().decode()
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        scripts = table.take(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[char_offsets] = True
        if COMBINING_MARK in scripts:
            scripts[(scripts == COMBINING_MARK) & is_boundary[:-1]] = NO_LETTER
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(scripts == COMBINING_MARK, 0, np.arange(len(scripts)))
                )
            ]
        is_boundary[1:-1] |= scripts[1:] != scripts[:-1]

        prev_weight, current_weight, next_weight = TRIGRAM_WEIGHTS
        hashes = code_points * current_weight
        hashes[1:] += code_points[:-1] * prev_weight * ~is_boundary[1:-1]
        hashes[:-1] += code_points[1:] * next_weight * ~is_boundary[1:-1]
        boundaries = np.flatnonzero(is_boundary)
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        start = boundaries[:-1][is_word]
        end = boundaries[1:][is_word]
        text_offsets = np.searchsorted(start, char_offsets)
        text_starts = np.repeat(char_offsets[:-1], np.diff(text_offsets))
        relative_bounds = (
            (bound - text_starts).astype(np.int32) for bound in (start, end)
        )
        return cls(
            text_offsets,
            *relative_bounds,
            scripts[start],
            hashes[scripts != NO_LETTER] >> 32 - hash_bits,
        )
