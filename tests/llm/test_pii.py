"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

from tests.compare import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data

FRAGMENTS = [
    *" .-+@()_é😀\n",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "25",
    "256.",
    "007.",
    "1.2.3.4",
]
FRAGMENTS += ["+44 20", "4111 1111 1111 1111"]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def get_known_spans(row):
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.kind != "identifier"
    ]


def get_discovered_identifiers(df):
    rows = df.collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_known_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (10, texts[10]), (10, texts[11]), (None, texts[10])]
    pii_df = find_personal_data(
        with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    )
    results = pii_df.collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    assert all(get_known_spans(row) == reference_spans(row.text) for row in results)
    assert {span.kind for row in results for span in row.spans} >= set(
        REFERENCE_PATTERNS
    )
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(pii_df))


def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 1_000_000 + " @",
        "1" * 500_000,
        "1 " * 300_000,
        "x@" + "y." * 200_000 + "z",
        "é 10.0.0.1 " * 10_000,
    ]
    rows = redact_personal_data(create_docs_df(spark, texts)).sort("doc_id").collect()
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "é [IP] " * 10_000]


def test_bootstrapping_discovers_identifiers_over_multiple_iterations(spark):
    handles = [f"handle_{i}" for i in range(4)]
    sentences = [
        *(f"write to user{i}@example.com" for i in range(12)),
        *(f"write to {handle}" for handle in handles),
        *(f"write to extra{i}@example.com" for i in range(12)),
        *(f"alias {handle}" for handle in [*handles, "second_hop_7"]),
        *(f"the person{i}@example.com" for i in range(9)),
        "the model-3000",
        "part number A1234567",
        "the end " * 99,
    ]
    docs = create_docs_df(
        spark,
        [
            f"{generate_text(n, 3)}{'x' * n} {sentence}"
            for n, sentence in enumerate(sentences)
        ],
    )
    assert get_discovered_identifiers(
        find_personal_data(docs, bootstrapping=BootstrapConfig(iterations=1))
    ) == set(handles)
    assert get_discovered_identifiers(find_personal_data(docs)) == {
        *handles,
        "second_hop_7",
    }


def test_secret_keys_and_supplied_values_seed_bootstrapping(spark):
    keys = [f"{i}abcdef0" * 5 for i in range(4)]
    badges = [f"B-1000{i}" for i in range(5)]
    assignments = [f'secret = "{key}"' for key in [*keys, "zz-top-99"]]
    docs = create_docs_df(spark, assignments + [f"badge {badge}" for badge in badges])
    seeds_df = spark.createDataFrame([(badge,) for badge in badges[:4]], "badge string")
    assert get_discovered_identifiers(find_personal_data(docs, seeds=seeds_df)) == {
        *keys,
        "zz-top-99",
        *badges,
    }


def test_redacts_seeds_when_no_pattern_is_accepted(spark):
    # Keys and badges are synthetic. `secret` has too few keys to be accepted, and `token` is mostly an ordinary word.
    secret_key, *token_keys = (f"{i}abcdef0" * 5 for i in range(5))
    texts = [
        f'secret = "{secret_key}"',
        f"leaked {secret_key} here",
        *(f'token = "{key}"' for key in token_keys),
        "badge B-10001",
    ]
    non_pii_texts = [
        "a token of thanks " * 99,
        'token = "zz-top-99"',
        "badge B-10002",
        f"commit {'9abcdef0' * 5}",
    ]
    seeds_df = spark.createDataFrame([("B-10001",)], "badge string")
    rows = (
        redact_personal_data(
            create_docs_df(spark, texts + non_pii_texts), seeds=seeds_df
        )
        .sort("doc_id")
        .collect()
    )
    redacted_texts = [
        'secret = "[IDENTIFIER]"',
        "leaked [IDENTIFIER] here",
        *['token = "[IDENTIFIER]"'] * 4,
    ]
    assert [row.text for row in rows] == [
        *redacted_texts,
        "badge [IDENTIFIER]",
        *non_pii_texts,
    ]


def test_fully_redacts_overlapping_spans(spark):
    texts = [
        "é a@1.2.3.4.com ü",
        "+1 (555) 10.20.30.40@example.com!",
        "😀 4111-1111-1111-1111.",
        "clean 1.5",
        None,
        "",
    ]
    docs = with_conflicting_columns(create_docs_df(spark, texts)).selectExpr(
        "*", "1 AS spans", "2 AS cuts"
    )
    rows = redact_personal_data(docs).sort("doc_id").collect()
    assert [row.text for row in rows] == [
        "é [EMAIL] ü",
        "[PHONE][EMAIL]!",
        "😀 [CARD].",
        "clean 1.5",
        None,
        "",
    ]
    assert preserves_conflicting_columns(rows) and all(
        (row.spans, row.cuts) == (1, 2) for row in rows
    )


def test_handles_empty_table(spark):
    assert find_personal_data(create_docs_df(spark, [])).collect() == []
