import os
import sys

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.errors import SourceError
from tillhouse.llm.bpe import (
    compile_lexicon,
    encode_texts,
    find_frequent_words,
    build_tokenizer,
)
from tillhouse.llm.lexicon import Lexicon
from tillhouse.llm.vocabulary import DEFAULT_FILE, read_vocabulary

REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
)
FRAGMENTS = [
    *" \n\t'sS1.!é  \x1c\x85",
    "re",
    "ll",
    "'t",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "😀",
]


def expected_ids(texts):
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_lexicon(texts, words=(b" the", b"the", b"'s", b" ")):
    vocabulary = read_vocabulary()
    lexicon = compile_lexicon(vocabulary, pa.array(words, pa.binary()))
    return encode_texts(pa.array(texts, pa.string()), vocabulary, lexicon).to_pylist()


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(texts):
    assert encode_with_lexicon(texts) == expected_ids(texts)


def test_unicode_character_classes_match_reference_tokenizer():
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 5, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}'s 1{character} " for character in characters]
    assert encode_with_lexicon(texts) == expected_ids(texts)


def test_encodes_very_long_words():
    texts = [
        "a" * 20_001,
        " " * 999 + "b",
        generate_text(1, 3000).replace(" ", ""),
        "=-" * 33,
    ]
    assert encode_with_lexicon(texts) == expected_ids(texts)


def test_lexicon_shares_suffixes_and_round_trips_through_file(tmp_path):
    words = [b"tap", b"taps", b"top", b"tops"]
    lexicon = Lexicon.compile(
        pa.array(words), pa.array([[1], [1, 9], [2], [2, 9]], pa.list_(pa.int32()))
    )
    assert len(lexicon.is_final) == 5
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes())
    mapped_lexicon = Lexicon.map_file(str(tmp_path / "lexicon"))
    is_known, ids = mapped_lexicon.look_up(
        pa.array([b"tops", b"ta", b"", b"tapss", b"\xff", b"tap"])
    )
    assert is_known.tolist() == [
        True,
        False,
        False,
        False,
        False,
        True,
    ] and ids.to_pylist() == [[2, 9], [1]]
    assert not mapped_lexicon.targets.flags.owndata


def test_encode_decode_round_trip_in_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 60_000), "before<|endoftext|>after"]
    docs = with_conflicting_columns(create_docs_df(spark, texts))
    tokenizer = build_tokenizer(docs, lexicon_words=50)
    rows = (
        docs.withColumn("code", tokenizer.encode("text"))
        .withColumn("back", tokenizer.decode("code"))
        .collect()
    )
    assert [row.code for row in rows] == expected_ids(texts)
    assert [row.back for row in rows] == [
        text or "" for text in texts
    ] and preserves_conflicting_columns(rows)

    malformed_ids = [[127], [64, 99_999, 65], [], [8582, 64]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*malformed_ids, None, [None, 64]]], "code array<int>"
    ).coalesce(1)
    decoded = [row[0] for row in ids_df.select(tokenizer.decode("code")).collect()]
    assert decoded == [
        *REFERENCE_TOKENIZER.decode_batch(malformed_ids, skip_special_tokens=False),
        "",
        "a",
    ]


def test_finds_most_frequent_words(spark):
    texts_df = create_docs_df(
        spark, [f"x hot hot warm rare{'a' * i}" for i in range(30)]
    ).select("text")
    assert find_frequent_words(texts_df, read_vocabulary(), 3).to_pylist() == [
        b" hot",
        b" warm",
        b"x",
    ]


def test_builds_working_tokenizer_from_empty_corpus(spark):
    tokenizer = build_tokenizer(create_docs_df(spark, []))
    assert [
        create_docs_df(spark, ["new words"]).select(tokenizer.encode("text")).first()[0]
    ] == expected_ids(["new words"])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SourceError):
        read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
