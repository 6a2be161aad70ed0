import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.bands import Bands
from tillhouse.llm.gray_index import GrayIndex
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)


def clustered_fingerprints(count, seed=0):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.array(fingerprints, np.uint64)


def reference_components(fingerprints, max_distance):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_fingerprint_matches_bitwise_majority_of_spark_xxhash64(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\x0bb  C d",
        "É a b a b a b",
        generate_text(1, 200),
        "the same " * 40_000,
    ]
    words_per_doc = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in words_per_doc
    ]
    df = spark.createDataFrame(
        zip(texts, shingles), "text string, shingles array<binary>"
    ).coalesce(1)
    hashes_col = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    for actual, hashes in df.select(fingerprint("text"), hashes_col).collect():
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert actual % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes)
        )


@pytest.mark.parametrize(("count", "distance"), [(1, 3), (5, 0), (900, 3), (900, 40)])
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    indexed_fingerprints = np.sort(clustered_fingerprints(900))[:count]
    queries = clustered_fingerprints(400)
    pairs = [
        pair
        for batch in GrayIndex(indexed_fingerprints).search(queries, distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(
            *np.nonzero(
                np.bitwise_count(queries[:, None] ^ indexed_fingerprints) <= distance
            )
        )
    )


@pytest.mark.parametrize(
    ("distance", "block_size", "leading_bands"),
    [(3, 7, None), (4, 1000, None), (0, 50, None), (3, 9, 2), (3, 200, 3)],
)
def test_groups_match_brute_force(spark, distance, block_size, leading_bands):
    fingerprints = clustered_fingerprints(600, seed=distance)
    df = spark.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), "id long, fingerprint long"
    )
    rows = (
        group_fingerprints(df, distance, block_size, leading_bands).sort("id").collect()
    )
    assert [row.component_id for row in rows] == reference_components(
        fingerprints, distance
    )


def test_prefix_collisions_stay_bounded_at_any_corpus_size():
    bands_by_count = {
        count: Bands.cheapest(3, count)
        for count in (0, *(10**power for power in range(12)))
    }
    assert all(
        count / 2**bands.lead_bits < 200 and len(bands.orders) <= 35
        for count, bands in bands_by_count.items()
    )
    assert len(bands_by_count[10**6].orders) == 4


@pytest.mark.parametrize("distance", [-1, 64])
def test_rejects_out_of_range_distance(distance):
    with pytest.raises(ValueError, match="distance"):
        Bands.cheapest(distance, 100)


def test_keeps_first_document_of_each_group(spark):
    long_text = generate_text(3, 20_000)
    rows = [
        (5, long_text),
        (2, long_text.upper().replace("É", "é")),
        (9, long_text + " more"),
        (7, None),
        (8, ""),
        (1, generate_text(4, 99)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, rows[-1], rows[0], (None, long_text)], TEXT_SCHEMA
        )
    )
    deduplicated_rows = drop_near_duplicates(docs).sort("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [
        None,
        1,
        1,
        2,
        7,
    ] and preserves_conflicting_columns(deduplicated_rows)


def test_handles_empty_table(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).collect() == []
