"""Hamming search over one block of Gray-ordered fingerprints (the HA-index of Tang, Yu, Aref et al., 2015).

Adjacent fingerprints in Gray order share many bits. Each node stores the bits common to all fingerprints in its
subtree, excluding those already stored by its ancestors. A search accumulates the Hamming distance as it descends
and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# A larger frontier of (query, node) pairs is split in half, which bounds memory use in dense clusters.
MAX_FRONTIER_SIZE = 2**16


class GrayIndex:
    """Tree index over a non-empty fingerprint array. `levels` holds each level's masks and patterns, root first."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, FAN_OUT)[: len(ones)]
            self.levels.insert(0, ((ones | zeros) & ~parent_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self.levels.insert(0, (ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of `(query, fingerprint)` indices within `max_distance` that agree on all `match_mask` bits."""
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, int),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, query_indices, nodes, distances = stack.pop()
            if len(nodes) > MAX_FRONTIER_SIZE:
                stack += [
                    (depth, query_indices[half::2], nodes[half::2], distances[half::2])
                    for half in (0, 1)
                ]
                continue
            masks, patterns = self.levels[depth]
            diff_bits = (queries[query_indices] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & np.uint64(match_mask) == 0)
            )
            if depth == len(self.levels) - 1:
                yield query_indices[matches], nodes[matches]
            else:
                children = (FAN_OUT * nodes[matches, None] + np.arange(FAN_OUT)).ravel()
                in_bounds = children < len(self.levels[depth + 1][0])
                parents = np.repeat(matches, FAN_OUT)[in_bounds]
                stack.append(
                    (
                        depth + 1,
                        query_indices[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the `(left, right)` pairs in place, so `roots` maps each index to the smallest index in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
