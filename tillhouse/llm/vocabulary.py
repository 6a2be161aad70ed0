"""A byte-level BPE vocabulary: pre-tokenizes text into words and merges each word's bytes into token ids."""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from tillhouse.errors import SourceError
from tillhouse.llm.arrays import (
    unflatten_lists,
    to_code_points,
    flatten_strings,
    flatten_lists,
    unflatten_strings,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
OTHER, LETTER, NUMBER, SPACE = range(4)
# English contraction suffixes, each of which forms a separate word together with its leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Words up to this many bytes are merged in one vectorized batch. Longer words would stall the batch, so use a heap.
SHORT_WORD_BYTES = 64


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables loaded from a tokenizer file. They take a few megabytes, regardless of corpus size."""

    tokens: pa.Array
    specials: dict[str, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    character_kinds: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian integer dtype that holds every token id plus one extra value."""
        return np.dtype("<u2" if len(self.tokens) < 2**16 else "<u4")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize `texts`, returning the words and each text's offset into them.

        Merges never cross word boundaries. A special token is a single word.
        """
        data, offsets = flatten_strings(texts)
        joined = data.tobytes().decode()
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        boundaries = np.searchsorted(char_offsets, offsets)
        special_spans = [
            match.span()
            for special in self.specials
            for match in re.finditer(re.escape(special), joined)
            if match.end()
            <= boundaries[np.searchsorted(boundaries, match.start(), "right")]
        ]
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[boundaries] = is_boundary[np.array(special_spans, int)] = True
        is_start = self._word_starts(to_code_points(joined), is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        word_offsets = char_offsets[np.flatnonzero(is_start)]
        return unflatten_strings(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids by repeatedly merging its best-ranked pair, leftmost first on ties."""
        data, offsets = flatten_strings(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        word_indices = [np.zeros(0, int)]
        results = [pa.array([], pa.list_(pa.int32()))]
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            word_indices.append([word_idx])
            ids = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            results.append(pa.array([ids], pa.list_(pa.int32())))

        active = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        symbols = symbols[concat_ranges(offsets[active], lengths[active])]
        lengths = lengths[active]
        while len(active):
            positions, ranks = self._best_pairs(symbols, lengths_to_offsets(lengths))
            done = ranks < 0
            drop_mask = np.repeat(done, lengths)
            word_indices.append(active[done])
            results.append(
                unflatten_lists(
                    symbols[drop_mask].astype(np.int32),
                    lengths_to_offsets(lengths[done]),
                )
            )
            symbols[positions[~done]] = self.merged_ids[ranks[~done]]
            drop_mask[positions[~done] + 1] = True
            symbols = symbols[~drop_mask]
            lengths = lengths[~done] - 1
            active = active[~done]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(word_indices), kind="stable")
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        values = ids.flatten().fill_null(-1).to_numpy()
        known_ids = pa.array(values, mask=(values < 0) | (values >= len(self.tokens)))
        data, token_offsets = flatten_strings(self.tokens.take(known_ids))
        texts = unflatten_strings(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def pack(self, ids: pa.Array) -> pa.Array:
        """Serialize each list of token ids to binary, using `id_type` for each id."""
        values, offsets = flatten_lists(ids)
        packed = unflatten_strings(
            values.astype(self.id_type).view(np.uint8), offsets * self.id_type.itemsize
        )
        return packed.cast(pa.binary())

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts.

        A word is a run of one character class. The last space in a run is attached to the following word.
        """
        char_classes = self.character_kinds.take(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1] = False
            is_start[positions + 1 + len(suffix)] = True
        return is_start

    def _best_pairs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank of each word's next merge. The rank is -1 if no merge applies."""
        ranks = self.pairs.get_indexer(_encode_pair(symbols, np.roll(symbols, -1)))
        ranks[offsets[1:] - 1] = -1
        # Compare as unsigned so that a rank of -1 sorts last.
        sort_keys = (ranks << 32 | np.arange(len(ranks))).view(np.uint64)
        best = np.minimum.reduceat(sort_keys, offsets[:-1]).view(np.int64)
        return best & 0xFFFFFFFF, best >> 32

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word using a heap and a linked list. The sentinel -1 marks the end and slots emptied by merges."""
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := _encode_pair(symbols[pos], symbols[next_pos[pos]]))
                in self.pairs
            ):
                heapq.heappush(heap, (self.pairs.get_loc(pair), pos, pair))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == _encode_pair(symbols[pos], symbols[next_pos[pos]]):
                symbols[pos], symbols[next_pos[pos]] = int(self.merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]


@functools.cache
def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer = json.loads(file.read_text(encoding="utf-8"))
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise SourceError(f"{file} is not a plain byte-level BPE tokenizer")

    ids = tokenizer["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    specials = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
    tokens = {
        ids[token]: token.translate(char_to_byte).encode("latin-1")
        for token in ids.keys() - specials.keys()
    }
    tokens |= {token_id: special.encode() for special, token_id in specials.items()}
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        specials=specials,
        byte_ids=np.array([ids[character] for character in alphabet]),
        pairs=pd.Index([_encode_pair(ids[left], ids[right]) for left, right in merges]),
        merged_ids=np.array([ids[left + right] for left, right in merges]),
        character_kinds=_build_character_classes(),
    )


def _encode_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer, which is negative if either id is negative."""
    return left << 31 | right


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its character in the tokenizer file: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


def _build_character_classes() -> np.ndarray:
    """Classify every code point, using the `tokenizers` regex engine because Unicode versions differ by library."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.arange(len(char_classes), dtype="<u4")
    planes = [
        plane.tobytes().decode("utf-32-le", "ignore")
        for plane in code_points.reshape(-1, 2**16)
    ]
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(negated_pattern), "")
        char_classes[
            to_code_points("".join(map(class_filter.normalize_str, planes)))
        ] = char_class
    return char_classes
