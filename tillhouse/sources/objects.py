"""Read files from an object store, selecting a reader by content type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import SourceError, raise_on_violations
from tillhouse.functions.text import matches_fully
from tillhouse.operators.rows import create_literal_df, named
from tillhouse.session import materialize
from tillhouse.sources.csv_text import (
    NULL_MARKERS,
    parse_csv_records,
    find_malformed_csv_records,
)
from tillhouse.sources.json_tables import find_invalid_json, parse_json_records
from tillhouse.sources.unknown import UNKNOWN_FIELDS_COLUMN, unknown_fields

CSV = "text/csv"
JSON = "application/json"
JSON_LINES = "application/x-ndjson"
CONTENT_TYPE_BY_EXTENSION = {"csv": CSV, "json": JSON, "jsonl": JSON_LINES}
READER_BY_CONTENT_TYPE = {CSV: "csv", JSON: "json"}
UNSUPPORTED = "unsupported"
OBJECT_URI_PATTERN = r"(?s)s3://([^/]+)/(.+)"
CORRUPT_RECORD_COLUMN = "_misfit"


class ObjectRecords(NamedTuple):
    """Parsed `records`, including unknown fields, and the `uri` and raw text of each `rejected` record."""

    records: DataFrame
    rejected: DataFrame


def route_objects(objects: DataFrame) -> DataFrame:
    """Add each object's `bucket`, `object_key` and `reader`. The reader depends only on the content type."""
    uri = F.col("uri")
    content_type = F.col("content_type")
    is_valid_uri = matches_fully(uri, OBJECT_URI_PATTERN)
    readers = [
        F.when(content_type == mime_type, reader)
        for mime_type, reader in READER_BY_CONTENT_TYPE.items()
    ]
    return objects.withColumns(
        {
            "bucket": F.when(
                is_valid_uri, F.regexp_extract(uri, OBJECT_URI_PATTERN, 1)
            ),
            "object_key": F.when(
                is_valid_uri, F.regexp_extract(uri, OBJECT_URI_PATTERN, 2)
            ),
            "reader": F.coalesce(*readers, F.lit(UNSUPPORTED)),
        }
    )


def read_folder_objects(
    spark: SparkSession, folder: str, content_type: str
) -> DataFrame:
    """Read the UTF-8 files under a folder into the `bucket_objects` schema. `object_id` is a hash of the path."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("object_id"),
        F.col("path").alias("uri"),
        F.lit(content_type).alias("content_type"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
        decode_body(),
    )


def decode_body() -> Column:
    """Decode `content` as UTF-8 into `body`, stripping any byte order mark."""
    return F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", "").alias(
        "body"
    )


def resolve_content_type(uri: str, explicit_type: str | None = None) -> str:
    """Return `explicit_type` if given, otherwise infer the content type from the file extension."""
    content_type = explicit_type or CONTENT_TYPE_BY_EXTENSION.get(
        uri.rpartition(".")[2].lower()
    )
    if content_type not in CONTENT_TYPE_BY_EXTENSION.values():
        raise SourceError(f"no reader for {uri} of type {content_type or 'unknown'}")
    return content_type


def read_object(
    spark: SparkSession,
    uri: str,
    fields: Mapping[str, str],
    content_type: str | None = None,
    multi_line: bool = False,
) -> ObjectRecords:
    """Read a CSV, JSON or JSON Lines file, or a folder of them, from any file system that Spark can access.

    `fields` maps each output string column to its source name. CSV files must all have the same header. Spark splits
    a large CSV file across tasks unless `multi_line` is set to allow line breaks within fields.
    """
    content_type = resolve_content_type(uri, content_type)
    try:
        if content_type == CSV:
            return _read_csv(spark, uri, fields, multi_line)
        if content_type == JSON:
            return parse_bodies(
                read_folder_objects(spark, uri, JSON).select("uri", "body"),
                fields,
                JSON,
            )
        lines = (
            spark.read.text(uri)
            .select("_metadata.file_path", "value")
            .toDF("uri", "body")
        )
        return parse_bodies(lines, fields, JSON_LINES)
    except (Py4JJavaError, PySparkException) as exc:
        hint = "it is missing, Spark has no connector for it, or its files have different headers"
        raise SourceError(f"cannot read {uri}: {hint}") from exc


def parse_bodies(
    files: DataFrame, fields: Mapping[str, str], content_type: str
) -> ObjectRecords:
    """Like `read_object`, for files loaded as `uri` and `body`. Invalid JSON raises rather than parsing as empty."""
    if content_type == CSV:
        rejected_df = find_malformed_csv_records(files).select("uri", "record")
        return ObjectRecords(
            parse_csv_records(files.select("body"), fields, unknown=True), rejected_df
        )
    if content_type == JSON_LINES:
        lines = files.withColumn("body", F.explode(F.split("body", "\n")))
        files = lines.withColumn("body", F.concat(F.lit("["), "body", F.lit("]")))
    raise_on_violations(find_invalid_json(files), SourceError, "not valid JSON")
    empty_rejected_df = create_literal_df(
        files.sparkSession, [], "uri string, record string"
    )
    return ObjectRecords(
        parse_json_records(files.select("body"), fields, unknown=True),
        empty_rejected_df,
    )


def _read_csv(
    spark: SparkSession, uri: str, headers: Mapping[str, str], multi_line: bool
) -> ObjectRecords:
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line)
    # Spark names a column with a blank header after its position.
    names = reader.csv(uri).columns
    raw_header = [
        "" if name == f"_c{index}" else name for index, name in enumerate(names)
    ]
    df = reader.csv(
        uri,
        _build_string_schema([*raw_header, CORRUPT_RECORD_COLUMN]),
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    cells = F.array(
        *(F.when(~named(name).isin(*NULL_MARKERS), named(name)) for name in names)
    )
    # Spark only detects a wrong field count when every column is read, so parse the file once, in full.
    df = df.toDF(*names, CORRUPT_RECORD_COLUMN).select(
        F.input_file_name().alias("uri"), cells.alias("cells"), CORRUPT_RECORD_COLUMN
    )
    df = materialize(df)

    header_indexes = {
        name: raw_header.index(header) if header in raw_header else -1
        for name, header in headers.items()
    }
    extra_fields = unknown_fields(
        F.lit(raw_header), F.col("cells"), headers.values()
    ).alias(UNKNOWN_FIELDS_COLUMN)
    return ObjectRecords(
        df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).select(
            *(
                F.get("cells", header_indexes[name]).alias(name)
                for name in header_indexes
            ),
            extra_fields,
        ),
        df.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)).select(
            "uri", F.col(CORRUPT_RECORD_COLUMN).alias("record")
        ),
    )


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
