"""Group near-duplicate texts: connected components of SimHash fingerprints within a small Hamming distance.

Fingerprints within `d` bits match exactly in all but at most `d` of their bands. Each distinct fingerprint is therefore
permuted once per choice of prefix bands, and Spark sorts each permutation (the `turn` column) by Gray rank, which makes
equal prefixes adjacent. The sorted rows are split into blocks of bounded size. Blocks are the upper nodes of the index:
their shared bits prune the block pairs to compare, and a task then traverses the tree within one block. Each task
returns a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import unflatten_lists, run_offsets
from tillhouse.llm.bands import FINGERPRINT_BITS, Bands
from tillhouse.llm.frames import sliced_udf, sanitize_text
from tillhouse.llm.gray_index import GrayIndex, union_components
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.session import materialize

SHINGLE_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
FINGERPRINTS_PER_BLOCK = 8192
SHINGLES_PER_BATCH = 2**15
BLOCK_SCHEMA = "turn int, rank long, first long, last long, ones long, zeros long, members array<long>"


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null text, or one with no words, has a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text.lower().split(), shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return sliced_udf(compute_fingerprints, "long")(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `key`, `fingerprint` and `component_id` (the smallest key in the group) for each row of `docs`.

    Null and empty texts form one group. Duplicate rows are preserved. A row with a null key still connects other rows,
    and its `component_id` is null only if its group has no non-null key. Only the `key` and `text` columns are read.
    """
    hashed = materialize(
        docs.select(
            F.col(key).alias("id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(hashed, max_distance).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest key in each group, with all its columns.

    Rows that share a key are kept or dropped together, and rows with a null key are always kept. `options` are passed
    to `find_near_duplicate_groups`.
    """
    groups = find_near_duplicate_groups(docs, key=key, **options)
    duplicate_keys = groups.filter(F.col(key) != F.col("component_id")).select(key)
    return docs.join(duplicate_keys, key, "left_anti").to(docs.schema)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = FINGERPRINTS_PER_BLOCK,
    leading_bands: int | None = None,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `id` and `fingerprint`.

    Each distinct fingerprint is searched only once. By default, `leading_bands` is chosen from the row count. Neither
    it nor `block_size` affects the result.
    """
    bands = (
        Bands(max_distance, leading_bands)
        if leading_bands
        else Bands.cheapest(max_distance, fingerprints.count())
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    blocks = materialize(_build_gray_blocks(distinct, bands, block_size))
    edges = _find_edges(_find_candidate_block_pairs(blocks, bands), bands)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(distinct, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = skew_join(members, min_ids, "component", spread_by="fingerprint").select(
        "fingerprint", "component_id"
    )
    labels = (
        linked.union(distinct)
        .groupBy("fingerprint")
        .agg(F.min("component_id").alias("component_id"))
    )
    return skew_join(fingerprints, labels, "fingerprint", spread_by="id").select(
        "id", "fingerprint", "component_id"
    )


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, int)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_gray_blocks(
    fingerprints: DataFrame, bands: Bands, block_size: int
) -> DataFrame:
    """Permute distinct fingerprints, sort them by Gray rank and split them into blocks.

    `ones` and `zeros` are masks of the bits that are set and unset, respectively, in every member of a block.
    """
    permutations = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(bands.orders)).alias("turn", "order")
    )
    ranked = permutations.select(
        "turn", bands.permuted(F.col("fingerprint"), F.col("order")).alias("bits")
    )
    ranked = ranked.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            permutation_ids, bits, ranks = (
                column.to_numpy() for column in batch.columns
            )
            offsets = run_offsets(np.arange(len(batch)) // block_size + permutation_ids)
            starts = offsets[:-1]
            yield pa.record_batch(
                {
                    "turn": permutation_ids[starts],
                    "rank": ranks[starts],
                    "first": bits[starts],
                    "last": bits[offsets[1:] - 1],
                    "ones": np.bitwise_and.reduceat(bits, starts),
                    "zeros": np.bitwise_and.reduceat(~bits, starts),
                    "members": unflatten_lists(bits, offsets),
                }
            )

    return ranked.orderBy("turn", "rank").mapInArrow(split_into_blocks, BLOCK_SCHEMA)


def _find_candidate_block_pairs(blocks: DataFrame, bands: Bands) -> DataFrame:
    """Pair each block with itself and with the later blocks that share a prefix and could contain a match.

    Only a block's first and last prefix (the `lead` column) can occur in another block.
    """
    prefixes = [
        F.shiftrightunsigned(bound, FINGERPRINT_BITS - bands.lead_bits)
        for bound in ("first", "last")
    ]
    left = blocks.select(
        "turn",
        "rank",
        "ones",
        "zeros",
        F.explode(F.array_distinct(F.array(*prefixes))).alias("lead"),
    )
    right = left.toDF("turn", "other_rank", "other_ones", "other_zeros", "lead")
    pairs = left.join(right, ["turn", "lead"]).filter(
        f"rank < other_rank AND bit_count(ones & other_zeros | zeros & other_ones) <= {bands.distance}"
    )
    members = blocks.select("turn", "rank", "members")
    queries = members.toDF("turn", "other_rank", "queries")
    cross_pairs = pairs.join(members, ["turn", "rank"]).join(
        queries, ["turn", "other_rank"]
    )
    self_pairs = blocks.select("turn", "members", F.col("members").alias("queries"))
    return self_pairs.union(cross_pairs.select(self_pairs.columns).hint("rebalance"))


def _find_edges(block_pairs: DataFrame, bands: Bands) -> DataFrame:
    """Return edges `(a, b)` connecting all near-duplicate fingerprints, at most one per fingerprint and block pair."""
    prefix_mask = 2**FINGERPRINT_BITS - 2 ** (FINGERPRINT_BITS - bands.lead_bits)
    orders = bands.orders

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for permutation_id, *sides in zip(*batch.columns):
                members, queries = (
                    side.values.to_numpy().view(np.uint64) for side in sides
                )
                nodes, node_ids = np.unique(
                    np.concatenate([members, queries]), return_inverse=True
                )
                roots = np.arange(len(nodes))
                for query_idx, member_idx in GrayIndex(members).search(
                    queries, bands.distance, prefix_mask
                ):
                    union_components(
                        roots, node_ids[len(members) + query_idx], node_ids[member_idx]
                    )
                nodes = bands.restored(nodes, orders[permutation_id.as_py()]).view(
                    np.int64
                )
                has_parent = nodes != nodes[roots]
                yield pa.record_batch(
                    {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}
                )

    return block_pairs.mapInArrow(search_block_pairs, "a long, b long")
