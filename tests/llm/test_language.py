import itertools

import numpy as np
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.errors import TillhouseError
from tillhouse.llm.language import viterbi_decode, train_identifier

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "north": ("sk", "ø", "rd", "ve", "ta"),
    "south": ("ci", "ón", "la", "zo", "ta"),
    "east": ("жи", "ло", "ва"),
}


def generate_language_text(language, num_words, seed=99):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_language_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    edge_case_rows = [(None, "north"), ("", "south"), ("unlabelled", None), rows[0]]
    return train_identifier(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def identify_languages(spark, identifier, texts):
    rows = (
        with_conflicting_columns(create_docs_df(spark, texts))
        .withColumn("found", identifier.identify("text"))
        .collect()
    )
    assert preserves_conflicting_columns(rows)
    return [row.found for row in rows]


def test_viterbi_matches_brute_force():
    lengths = [0, 1, 6, 3, 0, 6, 5, 2, 0] * 5
    penalty = 0.8
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    boundaries, states = viterbi_decode(scores, offsets, penalty)
    path = np.repeat(states, np.diff(boundaries))
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        path_scores = scores[paths, np.arange(start, end)].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert path[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_splits_mixed_text_at_language_boundaries(spark, identifier):
    segments = {
        "north": generate_language_text("north", 30) + " skø",
        "south": "ción " + generate_language_text("south", 60),
        "east": generate_language_text("east", 1),
    }
    text = "😀 " + ", ".join(segments.values()).upper()
    mixed_result, loanword_result = identify_languages(
        spark, identifier, [text, f"{segments['north']} ciónla {segments['north']}"]
    )
    assert {
        span.lang: text[span.start : span.end].lower() for span in mixed_result.spans
    } == segments
    assert mixed_result.lang == "south" and 0.5 < mixed_result.score < 0.8
    assert [span.lang for span in loanword_result.spans] == [
        "north"
    ] and loanword_result.score == pytest.approx(1)


def test_handles_edge_case_texts(spark, identifier):
    predictions = identify_languages(
        spark,
        identifier,
        [
            None,
            "",
            "42 !?",
            "́",
            "日本語",
            "skéø",
            generate_language_text("south", 60_000),
        ],
    )
    assert predictions[:4] == [("und", 0.0, [])] * 4
    assert predictions[4].lang in SYLLABLES and predictions[4].score < 0.5
    assert predictions[5].spans == [("north", 0, 5)] and predictions[6].lang == "south"


def test_language_is_undetermined_without_training_labels(spark):
    untrained_identifier = train_identifier(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_languages(spark, untrained_identifier, ["words", None])
        == [("und", 0.0, [])] * 2
    )
    assert identify_languages(spark, untrained_identifier, []) == []


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(TillhouseError):
        train_identifier(spark.range(999).selectExpr("'a' AS text", "id AS lang"))
