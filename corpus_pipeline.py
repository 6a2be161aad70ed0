"""From raw documents to training batches: filter, deduplicate, redact and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains `documents.parquet` and `labels.parquet`. Each stage's output is materialized as Parquet
in shared storage and read by the next stage, so losing an executor only recomputes part of one stage.

Every stage reads the full text and returns an empty result for empty input. All but the last pass other columns
through unchanged. Null text is treated as an empty string and remains null.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, pii, repeats, simhash
from tillhouse.llm.quality import train_classifier
from tillhouse.llm.queries import read_corpus_table
from tillhouse.session import build_session, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `data_dir` and keep documents that score at least 0.5.

    Identical texts are kept or dropped together. If there are no labels, all documents are kept.
    """
    classifier = train_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.filter(classifier.score("text") >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of 3-word shingles, Hamming distance <= 3).

    Empty texts form one group. Rows sharing a `doc_id` are kept or dropped together; rows with a null one are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in an earlier document.

    No rows are dropped. Rows sharing a `doc_id` are not deduplicated against each other; a null `doc_id` sorts last.
    """
    return _recompute_n_chars(repeats.remove_repeats(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace addresses, numbers and discovered identifiers with a PII type placeholder. No rows are dropped."""
    return _recompute_n_chars(pii.redact_personal_data(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and assign each sequence a length bucket and batch. Empty texts are not batched."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. An empty table produces no sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
