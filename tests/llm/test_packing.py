import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import expected_ids
from tillhouse.llm.packing import (
    optimal_bucket_lengths,
    pack_texts,
    build_padded_batches,
)


def padded_size(histogram, bucket_lengths):
    return sum(
        count * min(bound for bound in bucket_lengths if bound >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, num_buckets):
    bucket_lengths = optimal_bucket_lengths(histogram, num_buckets)
    candidates = itertools.combinations(histogram, min(num_buckets, len(histogram)) - 1)
    assert len(bucket_lengths) <= num_buckets
    assert padded_size(histogram, bucket_lengths) == min(
        padded_size(histogram, [*bounds, max(histogram)]) for bounds in candidates
    )


def test_packs_every_token_once_within_token_budget(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        *(generate_text(seed, seed % 30) for seed in range(200)),
        "a" + " a" * 63,
    ]
    docs = spark.createDataFrame(
        [*enumerate(texts), (None, "one two"), (None, "one two")], TEXT_SCHEMA
    )
    sequences_df = pack_texts(
        with_conflicting_columns(docs), max_length=64, buckets=4, token_budget=200
    )
    rows = sequences_df.sort("doc_id", "piece").collect()

    token_ids_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u2").tolist()
        batches[row.batch_id].append(row)
    assert token_ids_by_doc == {
        **dict(enumerate(expected_ids(texts))),
        None: 2 * expected_ids(["one two"])[0],
    }
    assert all(row.n_tokens == 0 for row in batches.pop(None)) and sorted(
        batches
    ) == list(range(len(batches)))

    histogram = Counter(row.n_tokens for row in rows if row.n_tokens)
    assert sum(row.padded_length or 0 for row in rows) == padded_size(
        histogram, optimal_bucket_lengths(histogram, 4)
    )
    assert (
        sum(len(batch) < 200 // batch[0].padded_length for batch in batches.values())
        <= 4
    )
    for padded_batch in build_padded_batches(sequences_df, b"\xff\xff").collect():
        batch_rows = sorted(
            batches.pop(padded_batch.batch_id), key=lambda row: row.slot
        )
        assert [row.slot for row in batch_rows] == list(range(len(batch_rows))) and len(
            padded_batch.token_ids
        ) <= 2 * 200
        assert padded_batch.token_ids == b"".join(
            row.token_ids.ljust(2 * padded_batch.padded_length, b"\xff")
            for row in batch_rows
        )
    assert not batches


def test_handles_empty_table_and_null_text(spark):
    assert pack_texts(create_docs_df(spark, [])).collect() == []
    assert pack_texts(create_docs_df(spark, [None])).collect() == [
        (0, 0, 0, None, None, None, b"")
    ]


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_texts(create_docs_df(spark, []), max_length=10, token_budget=9)
