"""A small causal self-attention model over subword ids, with its gradients, in NumPy.

One attention layer feeds one ReLU layer, whose residual path embeds the current token and the hashed last bigram,
so attention does not have to learn how words are spelled. The next token is predicted by a hierarchical softmax over
a Huffman tree (Morin and Bengio, 2005), which is exactly normalised and costs a few dot products instead of one per id.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    stable_argsort,
)

# Batch sizes for attention and the hidden layer, small enough to stay in the CPU cache.
WINDOWS_AT_ONCE, TARGETS_AT_ONCE = 2000, 2**13
# The targets of this many windows are sorted together, which is enough for most ids to form long runs.
WINDOWS_PER_SOFTMAX = 2**16
# Logits are clipped to this bound so that their exponentials are finite and positive in float32.
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Windows of `window` tokens advance by `stride`, so each token is predicted from more than `window - stride` tokens.
    Bigrams are hashed into `2**pair_bits` embeddings.
    """

    window: int = 16
    stride: int = 8
    attention_width: int = 8
    hidden_width: int = 32
    pair_bits: int = 15

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "the stride must be at least 1, and less than the window so that windows overlap"
            )

    @property
    def lead(self) -> int:
        """The number of boundary tokens that left-pad a text, so its first token is the first target of a window."""
        return self.window - self.stride + 1


@dataclass(frozen=True, eq=False)
class HuffmanTree:
    """A Huffman tree: each id's path of internal `nodes` and `turns` (+1 or -1), and each node's log odds of +1."""

    offsets: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HuffmanTree:
        """Build the tree from positive counts. Its log odds alone reproduce the unigram distribution."""
        num_leaves = len(counts)
        parents = np.zeros(2 * num_leaves - 1, int)
        signs = np.ones(2 * num_leaves - 1, np.float32)
        log_odds = []
        heap = sorted(zip(counts.tolist(), range(num_leaves)))
        for node in range(num_leaves, len(parents)):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left], parents[right], signs[left] = node, node, -1
            log_odds.append(math.log(right_count / left_count))
            heapq.heappush(heap, (left_count + right_count, node))

        steps = []
        ids = np.arange(num_leaves)
        current = np.arange(num_leaves)
        while len(ids):
            steps.append((ids, parents[current] - num_leaves, signs[current]))
            below_root = parents[current] < len(parents) - 1
            ids = ids[below_root]
            current = parents[current[below_root]]
        ids, nodes, turns = map(np.concatenate, zip(*steps))
        order = np.argsort(ids, kind="stable")
        return cls(
            lengths_to_offsets(np.bincount(ids)),
            nodes[order],
            turns[order],
            np.array(log_odds, np.float32),
        )

    def losses(
        self, node_weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's negative log probability, given its row of `hidden`.

        A run of equal ids shares one matrix product and a run of equal depths shares one sum, so this is fastest
        when the targets are sorted by `fastest_order`.
        """
        row_offsets = run_offsets(targets)
        steps, depths = self.paths(targets[row_offsets[:-1]])
        weights = node_weights.take(self.nodes.take(steps), axis=0)
        weights *= -self.turns[steps, None]
        bounds = zip(
            pairwise(row_offsets.tolist()),
            pairwise(lengths_to_offsets(depths).tolist()),
        )
        logits = [hidden[a:b].dot(weights[c:d].T) for (a, b), (c, d) in bounds]
        logits_by_depth = (
            np.concatenate(logits[start:end])
            for start, end in pairwise(run_offsets(depths).tolist())
        )
        return np.concatenate(
            [
                _softplus_in_place(part) @ np.ones(part.shape[1], part.dtype)
                for part in logits_by_depth
            ]
        )

    def gradients(
        self,
        node_weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the gradient of the summed, masked loss for `hidden`, and (nodes, gradients) for the targets' paths.

        The per-step arrays are the largest in training, so their buffers are reused to stay in the CPU cache.
        """
        steps, depths = self.paths(targets)
        nodes = self.nodes.take(steps)
        turns = self.turns.take(steps)
        weights = node_weights.take(nodes, axis=0)
        inputs = hidden.repeat(depths, axis=0)
        grad_logits = (
            -turns
            * loss_mask.repeat(depths)
            / (1 + _exp_in_place(turns * np.einsum("nd,nd->n", weights, inputs)))
        )
        weights *= grad_logits[:, None]
        grad_hidden = np.add.reduceat(weights, lengths_to_offsets(depths)[:-1])
        inputs = np.einsum("nd,n->nd", inputs, grad_logits, out=weights)
        return grad_hidden, _sum_by_row(nodes, inputs)

    def fastest_order(self, targets: np.ndarray) -> np.ndarray:
        """Return the indices that sort the targets by tree depth and then by id."""
        return stable_argsort(
            stable_argsort(stable_argsort(np.diff(self.offsets))).take(targets)
        )

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all steps on the paths of `ids`, and the length of each path."""
        depths = self.offsets[ids + 1] - self.offsets[ids]
        return concat_ranges(self.offsets[ids], depths), depths


@dataclass(frozen=True, eq=False)
class AttentionModel:
    """A language model with one flat `weights` array. Its last id is the boundary token that starts and ends every text."""

    architecture: Architecture
    tree: HuffmanTree
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, architecture: Architecture, seed: int = 0
    ) -> AttentionModel:
        """Initialise an untrained model that predicts the unigram distribution of the positive `counts` in any context."""
        shapes = _get_weight_shapes(architecture, len(counts))
        weights = np.zeros(sum(map(math.prod, shapes.values())), np.float32)
        model = cls(architecture, HuffmanTree.from_counts(counts), weights)
        rng = np.random.default_rng(seed)
        tables = model.tables()
        for name, scale in {
            "context": 0.1,
            "own": 0.05,
            "query": 0.05,
            "value": 0.1,
        }.items():
            tables[name][:] = rng.normal(0, scale, shapes[name])
        tables["nodes"][:, -1] = model.tree.log_odds
        return model

    @property
    def boundary(self) -> int:
        """The id of the boundary token."""
        return len(self.tree.log_odds)

    def tables(self) -> dict[str, np.ndarray]:
        """Return the named weight matrices as views of `weights`."""
        shapes = _get_weight_shapes(self.architecture, self.boundary + 1)
        parts = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, including its closing boundary token.

        Windows overlap, but each token is a target exactly once.
        """
        arch = self.architecture
        lengths = np.diff(offsets)
        window_counts = lengths // arch.stride + 1
        padded_offsets = lengths_to_offsets(arch.lead + window_counts * arch.stride)
        stream = np.full(
            padded_offsets[-1], self.boundary, np.min_scalar_type(self.boundary + 1)
        )
        stream[concat_ranges(padded_offsets[:-1] + arch.lead, lengths)] = ids
        starts = np.repeat(
            padded_offsets[:-1], window_counts
        ) + arch.stride * concat_ranges(0, window_counts)

        windows = np.lib.stride_tricks.sliding_window_view(stream, arch.window + 1)
        losses = [
            self._losses(windows[batch])
            for batch in _split_batches(starts, WINDOWS_PER_SOFTMAX)
        ]
        target_indices = concat_ranges(
            lengths_to_offsets(window_counts * arch.stride)[:-1], lengths + 1
        )
        return -segment_sums(
            np.concatenate(losses)[target_indices], lengths_to_offsets(lengths + 1)
        )

    def trained(
        self,
        windows: np.ndarray,
        target_counts: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ) -> AttentionModel:
        """Return a copy of the model after one Adagrad epoch over windows of `window + 1` tokens.

        Only the first `target_counts[i]` targets of window `i` contribute to the loss.
        """
        model = AttentionModel(self.architecture, self.tree, self.weights.copy())
        tables = model.tables()
        accumulators = {
            name: np.ones(len(table), np.float32) for name, table in tables.items()
        }
        loss_mask = np.arange(self.architecture.stride) < target_counts[:, None]
        for start in range(0, len(windows), batch_size):
            forward = ForwardPass(model, tables, windows[start : start + batch_size])
            for name, (rows, gradient) in forward.gradients(
                loss_mask[start : start + batch_size].ravel()
            ).items():
                _adagrad_step(
                    tables[name], accumulators[name], rows, gradient, learning_rate
                )
        return model

    def _losses(self, windows: np.ndarray) -> np.ndarray:
        """Return the loss of each target in each window. Rows are sorted for the softmax before the hidden layer widens them."""
        arch, tables = self.architecture, self.tables()
        previous_ids, current_ids, targets = _get_inputs_and_targets(
            windows, arch.stride
        )
        attention_batches = (
            Attention(tables, batch[:, :-1], arch.stride)
            for batch in _split_batches(windows, WINDOWS_AT_ONCE)
        )
        attention_output = np.concatenate(
            [attention.mixed for attention in attention_batches]
        )
        losses = np.empty(len(targets))
        for rows in _split_batches(self.tree.fastest_order(targets), TARGETS_AT_ONCE):
            batch_ids = current_ids.take(rows)
            pair_buckets = hash_token_pairs(
                previous_ids.take(rows), batch_ids, arch.pair_bits
            )
            hidden = _compute_hidden_layer(
                tables, attention_output.take(rows, axis=0), batch_ids, pair_buckets
            )
            losses[rows] = self.tree.losses(tables["nodes"], hidden, targets.take(rows))
        return losses


class Attention:
    """Causal attention for the last `stride` tokens of each window. The output `mixed` has one row per window and query.

    The other arrays put the windows on the last axis, so the arithmetic vectorises over long rows instead of tiny matrices.
    """

    def __init__(
        self, tables: dict[str, np.ndarray], inputs: np.ndarray, stride: int
    ) -> None:
        positions = np.arange(inputs.shape[1])
        self.distances = positions[-stride:, None] - positions
        causal_mask = np.where(
            self.distances >= 0, np.exp(tables["distance"][self.distances, 0]), 0
        )
        self.context = np.ascontiguousarray(
            tables["context"].take(inputs.T, axis=0).transpose(0, 2, 1)
        )
        self.queries = tables["query"].T @ self.context[-stride:]
        self.shares = _exp_in_place(
            np.einsum("qdw,kdw->qkw", self.queries, self.context)
        )
        self.shares *= causal_mask[..., None]
        self.shares *= 1 / self.shares.sum(axis=1, keepdims=True)
        output = np.einsum("qkw,kdw->qdw", self.shares, self.context)
        self.mixed = _transpose_windows_first(output).reshape(len(inputs) * stride, -1)


class ForwardPass:
    """The forward pass over a batch of windows, up to the `hidden` layer. Caches activations for the backward pass."""

    def __init__(
        self, model: AttentionModel, tables: dict[str, np.ndarray], windows: np.ndarray
    ) -> None:
        arch = model.architecture
        self.tree = model.tree
        self.tables = tables
        self.inputs = windows[:, :-1]
        previous_ids, self.asking, self.targets = _get_inputs_and_targets(
            windows, arch.stride
        )
        self.pairs = hash_token_pairs(previous_ids, self.asking, arch.pair_bits)
        self.askers = tables["context"].take(self.asking, axis=0)

        layer = Attention(tables, self.inputs, arch.stride)
        self.context, self.queries, self.attention = map(
            _transpose_windows_first, (layer.context, layer.queries, layer.shares)
        )
        self.distances = layer.distances
        self.mixed = layer.mixed
        self.hidden = _compute_hidden_layer(tables, self.mixed, self.asking, self.pairs)

    def gradients(
        self, loss_mask: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the sparse gradient of the summed, masked loss for each table, as (row indices, row gradients)."""
        grad_hidden, grad_nodes = self.tree.gradients(
            self.tables["nodes"], self.hidden, self.targets, loss_mask
        )
        grad_hidden *= self.hidden > 0
        grad_hidden[:, -1] = 0
        grad_mixed = (grad_hidden @ self.tables["value"].T).reshape(self.queries.shape)
        grad_attention = grad_mixed @ self.context.transpose(0, 2, 1)
        grad_scores = self.attention * (
            grad_attention
            - np.einsum("wqk,wqk->wq", grad_attention, self.attention)[..., None]
        )
        grad_queries = (grad_scores @ self.context).reshape(self.askers.shape)
        grad_context = (
            self.attention.transpose(0, 2, 1) @ grad_mixed
            + grad_scores.transpose(0, 2, 1) @ self.queries
        )
        grad_context[:, -len(self.distances) :] += (
            grad_queries @ self.tables["query"].T
        ).reshape(self.queries.shape)
        causal_mask = self.distances >= 0
        return {
            "context": _sum_by_row(
                self.inputs.ravel(), grad_context.reshape(self.inputs.size, -1)
            ),
            "own": _sum_by_row(self.asking, grad_hidden),
            "pair": _sum_by_row(self.pairs, grad_hidden),
            "query": (
                np.arange(len(self.tables["query"])),
                self.askers.T @ grad_queries,
            ),
            "value": (np.arange(len(self.tables["value"])), self.mixed.T @ grad_hidden),
            "distance": _sum_by_row(
                self.distances[causal_mask],
                grad_scores.sum(axis=0)[causal_mask][:, None],
            ),
            "nodes": grad_nodes,
        }


def hash_token_pairs(
    previous_ids: np.ndarray, current_ids: np.ndarray, bits: int
) -> np.ndarray:
    """Hash each pair of token ids into one of `2**bits` embedding buckets."""
    pairs = previous_ids.astype(np.uint64) << 32 | current_ids.astype(np.uint64)
    return (pairs * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)


def _get_weight_shapes(
    architecture: Architecture, vocab_size: int
) -> dict[str, tuple[int, int]]:
    """Return each weight matrix's shape. The key projection is folded into `query`; `own` and `pair` are the residual path."""
    attention_width = architecture.attention_width
    hidden_width = architecture.hidden_width
    return {
        "context": (vocab_size, attention_width),
        "own": (vocab_size, hidden_width),
        "pair": (2**architecture.pair_bits, hidden_width),
        "query": (attention_width, attention_width),
        "value": (attention_width, hidden_width),
        "distance": (architecture.window, 1),
        "nodes": (vocab_size - 1, hidden_width),
    }


def _get_inputs_and_targets(
    windows: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous, current and target token ids for each prediction in the windows."""
    return (
        windows[:, -stride - 2 : -2].ravel(),
        windows[:, -stride - 1 : -1].ravel(),
        windows[:, -stride:].ravel(),
    )


def _compute_hidden_layer(
    tables: dict[str, np.ndarray],
    attention_output: np.ndarray,
    current_ids: np.ndarray,
    pair_buckets: np.ndarray,
) -> np.ndarray:
    """Compute the ReLU layer. Its last unit is fixed at 1, so the last weight of each tree node acts as a bias."""
    hidden = attention_output @ tables["value"]
    hidden += tables["own"].take(current_ids, axis=0)
    hidden += tables["pair"].take(pair_buckets, axis=0)
    hidden.clip(0, np.inf, out=hidden)
    hidden[:, -1] = 1
    return hidden


def _adagrad_step(
    table: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one Adagrad step in place. `rows` must be distinct; `accumulator` sums each row's mean squared gradients."""
    accumulator[rows] = totals = (
        accumulator.take(rows) + np.square(gradient).sum(axis=1) / table.shape[1]
    )
    table[rows] = (
        table.take(rows, axis=0) - learning_rate * gradient / np.sqrt(totals)[:, None]
    )


def _transpose_windows_first(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.transpose(2, 0, 1))


def _split_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(values, range(batch_size, len(values), batch_size))


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate the logits in place."""
    return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


def _softplus_in_place(logits: np.ndarray) -> np.ndarray:
    """Compute `log(1 + exp(logits))` in place."""
    odds = _exp_in_place(logits)
    odds += 1
    return np.log(odds, out=odds)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of `values` for each.

    Most indices occur once and bypass `reduceat`, which is slow on short runs.
    """
    order = stable_argsort(rows)
    offsets = run_offsets(rows.take(order))
    first_indices = order.take(offsets[:-1])
    counts = offsets[1:] - offsets[:-1]
    sums = values.take(first_indices, axis=0)
    is_repeated = counts > 1
    lengths = counts[is_repeated]
    sums[is_repeated] = np.add.reduceat(
        values.take(order[is_repeated.repeat(counts)], axis=0),
        lengths.cumsum() - lengths,
    )
    return rows.take(first_indices), sums
