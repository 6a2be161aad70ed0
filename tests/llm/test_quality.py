import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.quality import FeatureConfig, TrainingConfig, train_classifier

LABEL_SCHEMA = "doc_id long, quality int"


def collect_scores(docs, classifier):
    return [row[0] for row in docs.select(classifier.score("text")).collect()]


def test_learns_word_order_and_generalizes_to_held_out_rows(spark):
    texts = [
        f"{generate_text(n, 5)} {'well said' if n % 2 else 'said well'} {generate_text(-n, 5)}"
        for n in range(400)
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*texts, *EDGE_CASE_TEXTS, "well said, " * 100_000])
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (400, 0),
        (401, 1),
    ]
    classifier = train_classifier(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    rows = docs.withColumn("score", classifier.score("text")).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in rows[300:400]) >= 97
    assert all(0 <= row.score <= 1 for row in rows) and preserves_conflicting_columns(
        rows
    )
    assert rows[400].score == rows[401].score and rows[408].score == rows[409].score


def test_single_update_matches_hand_computed_weight(spark):
    docs = create_docs_df(spark, ["word"])
    labels_df = spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    training_config = TrainingConfig(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = train_classifier(
        docs, labels_df, features=FeatureConfig(orders=1), learning=training_config
    ).weights
    # The word's gradient is -0.5, so its weight is (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25). The L1 penalty zeroes the bias.
    assert weights[weights != 0] == pytest.approx([0.4])


def test_ngrams_do_not_cross_document_boundaries():
    feature_config = FeatureConfig(orders=3)
    feature_indices, offsets = feature_config.cells(pa.array(["a b c", "", "d e f"]))
    assert np.array_equal(
        feature_indices[offsets[2] :], feature_config.cells(pa.array([" d  e\nf "]))[0]
    )


def test_score_is_one_half_without_training_data(spark):
    docs = create_docs_df(spark, ["text", None])
    classifier = train_classifier(
        docs.limit(0),
        spark.createDataFrame([], LABEL_SCHEMA),
        learning=TrainingConfig(epochs=1),
    )
    assert (
        collect_scores(docs, classifier) == [0.5, 0.5]
        and collect_scores(docs.limit(0), classifier) == []
    )
