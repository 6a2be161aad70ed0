import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.blocks import FAN_IN
from tillhouse.llm.repeats import cut_repeats, remove_repeats
from tillhouse.llm.suffix_array import longest_previous_factors


def reference_cut_repeats(rows, min_length):
    """Yield each row's `doc_id`, kept bytes and removed spans, using a brute-force index of all byte windows."""
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], sort_key)
    for doc_id, sort_key, data in docs:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < sort_key:
                repeat_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield doc_id, kept_bytes, [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ]


def generate_overlapping_texts(seed):
    """Generate rows with shared substrings of varying length, boilerplate, periodic text and null or duplicate IDs."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 9000,
        "ab" * 400,
        "a" * 49,
        "a" * 50,
        "\x00" * 70,
        generate_text(0, 12_000),
    ]
    for i in range(150):
        excerpts = [
            (text or "")[(start := rng.randint(0, 90)) : start + rng.randint(0, 130)]
            for text in rng.sample(texts, 3)
        ]
        texts.append(
            generate_text(i, 9).join(excerpts)
            + "all rights are reserved by nobody" * (i % 3)
        )
    rows = [
        (rng.randint(-50, 400), text)
        for text in texts + rng.sample(texts, 20) + texts[10:16]
    ]
    return [
        *rows,
        *rows[-9:],
        (None, texts[-1]),
        (None, generate_text(999, 40)),
        (None, generate_text(999, 40)),
    ]


@settings(max_examples=100)
@given(
    st.lists(st.sampled_from(b"\x00ab"), min_size=1, max_size=60).map(bytes),
    st.integers(1, 4),
)
def test_longest_previous_factors_match_brute_force(text, min_length):
    positions = np.arange(len(text))
    factors = longest_previous_factors(
        np.frombuffer(text, np.uint8),
        positions,
        len(text) - positions,
        positions,
        min_length,
    )
    expected = [
        max(
            (len(os.path.commonprefix([text[i:], text[j:]])) for j in range(i)),
            default=0,
        )
        for i in positions
    ]
    assert factors.tolist() == [factor * (factor >= min_length) for factor in expected]


@pytest.mark.parametrize(
    ("length", "crowd", "fan_in"),
    [
        (50, 2048, FAN_IN),
        (50, 3, FAN_IN),
        (13, 40, FAN_IN),
        (1, 10**6, FAN_IN),
        (50, 3, 2),
        (50, 2048, 3),
    ],
)
def test_cut_repeats_matches_brute_force(spark, length, crowd, fan_in):
    rows = generate_overlapping_texts(seed=crowd)
    options = {"crowd": crowd, "block_bytes": 30_000, "fan_in": fan_in}
    result_df = cut_repeats(
        spark.createDataFrame(rows, TEXT_SCHEMA), min_length=length, **options
    )
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_cut_repeats(rows, length), key=repr
    )


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    passage = "p" + generate_text(1, 30) + "q"
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [f"é{passage}é", f"ĩ{passage}è", passage, None, "short", "short"]
        )
    )
    rows = (
        remove_repeats(docs.withColumn("spans", docs.doc_id)).sort("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        f"é{passage}é",
        "ĩè",
        "",
        None,
        "short",
        "short",
    ]
    assert preserves_conflicting_columns(rows) and all(
        row.spans == row.doc_id for row in rows
    )


def test_handles_empty_table_and_null_text(spark):
    assert cut_repeats(create_docs_df(spark, [])).collect() == []
    assert cut_repeats(create_docs_df(spark, [None])).collect() == [(0, None, [], b"")]
