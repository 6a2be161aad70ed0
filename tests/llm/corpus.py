"""Small synthetic corpora for tests."""

import random

TEXT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é",
    "42 !?",
    "\x00\x00",
    "日本語のテキスト 😀 é",
    "one two",
    "one two",
]
# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "row",
    "block",
    "shard",
    "key",
    "value",
    "count",
    "label",
    "digest",
    "piece",
    "rank",
    "a.b",
)


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "su", "tha", "vo", "é")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
