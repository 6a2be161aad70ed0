"""Tests for the queries on the provided datasets and for the pipeline on synthetic data."""

import hashlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_bpe import REFERENCE_TOKENIZER, expected_ids
from tests.llm.test_pii import reference_spans
from tests.llm.test_repeats import reference_cut_repeats
from tests.llm.test_simhash import reference_components
from tests.llm.test_vector_search import brute_force_search
from tillhouse.llm import queries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(small_dir):
    docs, labels = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").sort_values("doc_id", ignore_index=True)


@pytest.fixture
def result(spark, small_dir):
    return (
        lambda query: query(spark, small_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def sha256_digests(values):
    return [hashlib.sha256(value).hexdigest() for value in values]


def test_token_digests_match_reference(result, documents):
    rows = result(queries.token_round_trips)
    assert list(rows.ids_sha256) == sha256_digests(
        np.array(ids, "<u4") for ids in expected_ids(documents.text)
    )
    assert list(rows.decoded_sha256) == sha256_digests(
        documents.text.str.encode("utf-8")
    )


def test_near_duplicates_match_reference(result):
    rows = result(queries.near_duplicates)
    assert rows.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    fingerprints = np.array([int(value, 16) for value in rows.fingerprint], np.uint64)
    assert list(rows.component_id) == list(
        rows.doc_id[reference_components(fingerprints, 3)]
    )


def test_repeated_passages_match_reference(result, documents):
    rows = result(queries.repeated_passages)
    expected = list(reference_cut_repeats(zip(documents.doc_id, documents.text), 50))
    assert list(rows.kept_sha256) == sha256_digests(
        kept_bytes for _, kept_bytes, _ in expected
    )
    assert list(rows.n_bytes - rows.n_removed) == [
        len(kept_bytes) for _, kept_bytes, _ in expected
    ]
    assert list(rows.n_spans) == [len(spans) for _, _, spans in expected]


def test_exact_search_matches_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(queries.highest_inner_products(spark, small_dir).collect()) == sorted(
        expected
    )


def test_approximate_search_recall(spark, medium_dir):
    matrix = np.stack(
        pd.read_parquet(f"{medium_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    expected = {
        (row[0], row[2]) for row in brute_force_search(matrix.astype(float), 20, 20)
    }
    actual = set(
        queries.approximate_neighbours(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_personal_data_matches_reference(result, documents):
    rows = result(queries.personal_data)
    expected_spans = [
        [":".join(map(str, span)) for span in reference_spans(text)]
        for text in documents.text
    ]
    assert list(rows.base_sha256) == sha256_digests(
        ",".join(spans).encode() for spans in expected_spans
    )
    assert list(rows.n_email + rows.n_ip + rows.n_card + rows.n_phone) == list(
        map(len, expected_spans)
    )
    assert 0 < rows.spans.str.contains("identifier").mean() < 0.03


def test_language_accuracy_on_held_out_rows(result, documents):
    rows = result(queries.document_languages)
    assert (rows.lang_pred == documents.lang)[
        rows.held_out
    ].mean() >= 0.95 and rows.score.between(0, 1).all()


def test_quality_accuracy_on_held_out_rows(result, documents):
    rows = result(queries.quality_scores)
    assert (rows.predicted == documents.quality)[
        rows.held_out & documents.quality.notna()
    ].mean() >= 0.93


def run_pipeline(spark, data_dir, texts, labels):
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in texts], DOCUMENT_SCHEMA
    )
    with_conflicting_columns(docs).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, str(data_dir)).sort("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u2").tolist()
        )
    return {
        doc_id: REFERENCE_TOKENIZER.decode(token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {i: generate_text(i, 80) for i in range(40)} | {
        40: generate_text(40, 30_000)
    }
    spam_docs = {100 + i: "BUY NOW!! " * (20 + i) for i in range(20)}
    # The email address is synthetic.
    dirty_docs = {
        200: clean_docs[1],
        201: f"{generate_text(201, 60)}<{clean_docs[2][:150]}>",
        202: f"{generate_text(202, 50)} ann@example.com",
    }
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, generate_text(203, 50)),
        (400, "ka lo"),
        (400, "ka lo"),
    ]
    labels = [(doc_id, 1) for doc_id in range(30)] + [
        (doc_id, 0) for doc_id in range(100, 110)
    ]
    texts = run_pipeline(
        spark,
        tmp_path,
        [*(clean_docs | spam_docs | dirty_docs).items(), *edge_case_rows],
        labels,
    )
    assert clean_docs.items() <= texts.items() and not texts.keys() & {*spam_docs, 200}
    assert (texts[201], texts[202]) == (
        f"{generate_text(201, 60)}<>",
        f"{generate_text(202, 50)} [EMAIL]",
    )
    assert texts[None] == generate_text(203, 50)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == {}
