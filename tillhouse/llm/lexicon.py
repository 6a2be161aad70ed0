"""A minimal acyclic finite-state transducer that maps words to their ids (Daciuk, Mihov, Watson and Watson, 2000).

Words share states for common prefixes and suffixes. The arc outputs along a word's path sum to the index of its id
list. The automaton is stored as flat arrays in a single Arrow file and is memory-mapped without deserialization.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    unflatten_lists,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
)

# A flag marking the state as final, followed by the label byte and target state of each arc.
State = tuple[int, ...]


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Each state has four 64-bit `labels`, a bitmap of its outgoing arc bytes. The last state is the start state."""

    labels: np.ndarray
    first_arcs: np.ndarray
    is_final: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, words: pa.Array, ids: pa.Array) -> Lexicon:
        """Build the automaton from distinct, non-empty words and their id lists."""
        order = pc.sort_indices(words)
        states = _build_minimal_states(words.take(order).to_pylist())
        labels = [0] * (4 * len(states))
        targets = []
        outputs = []
        word_counts = []
        for state_id, state in enumerate(states):
            num_words = state[0]
            for byte, target in zip(state[1::2], state[2::2]):
                labels[4 * state_id + byte // 64] |= 1 << byte % 64
                targets.append(target)
                outputs.append(num_words)
                num_words += word_counts[target]
            word_counts.append(num_words)
        labels = np.array(labels, np.uint64)
        flat_ids, id_offsets = flatten_lists(ids.take(order))
        return cls(
            labels=labels,
            first_arcs=lengths_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            is_final=np.array([state[0] for state in states], np.uint8),
            targets=np.array(targets, np.int32),
            outputs=np.array(outputs, np.int32),
            id_offsets=id_offsets.astype(np.int32),
            ids=flat_ids,
        )

    @classmethod
    def map_file(cls, path: str) -> Lexicon:
        """Memory-map a file containing the output of `to_bytes`. All workers on a host share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{name: batch[name].values.to_numpy() for name in batch.column_names}
        )

    def to_bytes(self) -> bytes:
        """Serialize the lexicon in the Arrow IPC file format."""
        batch = pa.record_batch(
            {
                name: unflatten_lists(array, np.array([0, len(array)]))
                for name, array in vars(self).items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up all words at once, one byte per step. Return a mask of the words found, and their id lists."""
        data, offsets = flatten_strings(words)
        indices = np.full(len(words), -1)
        active = np.flatnonzero(np.diff(offsets))
        pos = offsets[active]
        state = np.full(len(active), len(self.is_final) - 1)
        total = np.zeros(len(active), int)
        while len(active) and len(self.targets):
            byte = data[pos]
            bitmap_index = 4 * state + (byte >> 6)
            # Shift this byte's bit into the sign position, leaving only the bits of smaller bytes below it.
            bits = self.labels[bitmap_index] << (63 - (byte & 63))
            arc = self.first_arcs[bitmap_index] + np.bitwise_count(bits) - 1
            pos = pos + 1
            state = self.targets[arc]
            total = total + self.outputs[arc]
            has_arc = bits.view(np.int64) < 0
            at_end = pos == offsets[active + 1]
            accepted = np.flatnonzero(has_arc & at_end & (self.is_final[state] == 1))
            indices[active[accepted]] = total[accepted]
            remaining = np.flatnonzero(has_arc & ~at_end)
            active = active[remaining]
            pos = pos[remaining]
            state = state[remaining]
            total = total[remaining]
        return indices >= 0, unflatten_lists(self.ids, self.id_offsets).take(
            indices[indices >= 0]
        )


def _build_minimal_states(sorted_words: Iterable[bytes]) -> list[State]:
    """Return the states in reverse topological order. Each is deduplicated once no later word can modify it."""
    register: dict[State, int] = {}
    path, previous = [[0]], b""

    def minimize_suffix(depth: int) -> None:
        for byte in reversed(previous[depth:]):
            target = register.setdefault(tuple(path.pop()), len(register))
            path[-1] += byte, target

    for word in sorted_words:
        prefix_length = len(os.path.commonprefix([previous, word]))
        minimize_suffix(prefix_length)
        path += ([0] for _ in word[prefix_length:])
        path[-1][0], previous = 1, word
    minimize_suffix(0)
    return [*register, tuple(path[0])]
