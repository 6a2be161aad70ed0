"""Parse raw retail records from data received after the export: files, card documents, API responses and messages.

With `unknown=True`, each record also lists any fields that are not declared in the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import parse_json_object
from tillhouse.functions.numbers import INTEGER_PATTERN, parse_whole
from tillhouse.operators.rows import compute_once, all_not_null
from tillhouse.operators.sizes import repartition_if_small
from tillhouse.sources.csv_text import parse_csv_records, find_malformed_csv_records
from tillhouse.sources.documents import (
    PageExtractor,
    tab_separated_table,
    extract_table_records,
)
from tillhouse.sources.json_tables import parse_json_records
from tillhouse.sources.objects import CSV, JSON
from tillhouse.sources.rest import OK
from tillhouse.sources.unknown import UNKNOWN_FIELDS_COLUMN, extract_unknown_fields

# Columns of each raw table and their field names in the source files.
PRODUCT_HEADERS = {
    "row_index": "",
    "product_name": "product_name",
    "product_price": "product_price",
    "weight": "weight",
    "category": "category",
    "ean": "EAN",
    "date_added": "date_added",
    "uuid": "uuid",
    "removed": "removed",
    "product_code": "product_code",
}
DATE_JSON_FIELDS = {
    "sale_time": "timestamp",
    "sale_month": "month",
    "sale_year": "year",
    "sale_day": "day",
    "time_period": "time_period",
    "date_uuid": "date_uuid",
}
CARD_COLUMNS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
STORE_JSON_FIELDS = (
    "address",
    "longitude",
    "lat",
    "locality",
    "store_code",
    "staff_numbers",
    "opening_date",
    "store_type",
    "latitude",
    "country_code",
    "continent",
)

# Store API endpoints for the total store count and per-store details.
STORE_COUNT_PATH = "/number_stores"
STORE_PATH = "/store_details/"


def parse_product_records(objects_df: DataFrame, unknown: bool = False) -> DataFrame:
    """Parse CSV objects into raw product records, keeping `object_id` and `modified_at`."""
    records_df = parse_csv_records(
        _select_bodies(objects_df, CSV), PRODUCT_HEADERS, unknown=unknown
    )
    return records_df.withColumn(
        "row_index", parse_whole(F.col("row_index")).cast("bigint")
    )


def rejected_product_records(objects_df: DataFrame) -> DataFrame:
    """Return the CSV records that `parse_product_records` skips for a wrong field count, with their file's `uri`."""
    return find_malformed_csv_records(_select_bodies(objects_df, CSV, "uri"))


def parse_date_records(objects_df: DataFrame, unknown: bool = False) -> DataFrame:
    """Parse JSON objects into raw date records, keeping `object_id` and `modified_at`."""
    return parse_json_records(
        _select_bodies(objects_df, JSON), DATE_JSON_FIELDS, unknown
    )


def parse_card_records(
    documents_df: DataFrame, extractor: PageExtractor = tab_separated_table
) -> DataFrame:
    """Extract raw card records from every page of the card documents."""
    return extract_table_records(documents_df.select("pages"), CARD_COLUMNS, extractor)


def decode_store_responses(responses_df: DataFrame) -> DataFrame:
    """Decode store API responses.

    Adds `record`, which holds the parsed fields of a valid response (status 200 with a single JSON object) and is
    null otherwise, and `store_number`, which is set for store detail requests.
    """
    parsed_body = parse_json_object(
        F.col("body"), (*STORE_JSON_FIELDS, "number_stores")
    )
    store_number = F.regexp_substr(
        "request_path", F.lit(rf"(?<=\A{STORE_PATH}){INTEGER_PATTERN}\z")
    ).cast("bigint")
    decoded_df = compute_once(
        repartition_if_small(responses_df),
        "record",
        F.when(F.col("status_code") == OK, parsed_body),
    )
    return decoded_df.withColumn("store_number", store_number)


def extract_store_records(
    responses_df: DataFrame, *response_columns: str, unknown: bool = False
) -> DataFrame:
    """Extract raw store records from valid responses, with `response_columns` as the leading columns."""
    valid_df = decode_store_responses(responses_df).filter(
        all_not_null("store_number", "record")
    )
    extra_columns = (
        [
            extract_unknown_fields(F.col("body"), STORE_JSON_FIELDS).alias(
                UNKNOWN_FIELDS_COLUMN
            )
        ]
        if unknown
        else []
    )
    return valid_df.select(
        *response_columns,
        "store_number",
        *(f"record.{field}" for field in STORE_JSON_FIELDS),
        *extra_columns,
    )


def extract_store_count() -> Column:
    """Return the store count reported in a decoded response."""
    return parse_whole(F.col("record.number_stores")).cast("bigint")


def _select_bodies(
    objects_df: DataFrame, content_type: str, *extra_columns: str
) -> DataFrame:
    return objects_df.filter(F.col("content_type") == content_type).select(
        "object_id", "modified_at", *extra_columns, "body"
    )
