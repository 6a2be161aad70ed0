"""Queries that run each operator on a full table from a data directory and return results small enough to compare."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import curve_search, exact_search, packing, pii, repeats, simhash
from tillhouse.llm.arrays import flatten_lists
from tillhouse.llm.bpe import build_tokenizer
from tillhouse.llm.language import train_identifier
from tillhouse.llm.quality import train_classifier
from tillhouse.llm.word_baseline import compute_baseline_scores
from tillhouse.operators.sizes import repartition_if_small

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning it for parallelism if it is a single small file."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold` out of `num_folds`, based on the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        hashes = (
            hashlib.sha256(ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets)
        )
        return pa.array([digest.hexdigest() for digest in hashes], pa.string())

    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = build_tokenizer(docs)
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for passages of 50+ bytes seen in an earlier document, and a digest of the rest."""
    deduplicated = repeats.cut_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector, with components quantized to 1/1024."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", exact_search.quantize("embedding", 1024))
    return exact_search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using Hilbert curve search."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return curve_search.nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest for the known kinds, and all spans as `kind:start:end`."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of BPE token ids, each with its length bucket and batch position."""
    return packing.pack_texts(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and per-language spans. A fifth of the data is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = docs.select(
        "doc_id",
        train_identifier(docs.filter(~held_out)).identify("text").alias("found"),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    classifier = train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
