"""Parse, clean and store deliveries: card documents, API responses, and CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import SourceError, raise_on_violations
from tillhouse.operators.rows import union_all
from tillhouse.operators.winners import last_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.documents import (
    PageExtractor,
    tab_separated_table,
    extract_table_cells,
    extract_table_records,
)
from tillhouse.sources.json_tables import find_invalid_json
from tillhouse.sources.landed import read_table
from tillhouse.sources.objects import (
    CSV,
    JSON,
    UNSUPPORTED,
    read_folder_objects,
    route_objects,
)
from tillhouse.sources.unknown import collect_unknown_fields, pivot_unknown_fields
from tillhouse.warehouse.cleaning import read_dates
from tillhouse.warehouse.deliveries import (
    CARD_COLUMNS,
    parse_card_records,
    parse_date_records,
    parse_product_records,
    rejected_product_records,
    extract_store_records,
    decode_store_responses,
)
from tillhouse.warehouse.folder import overwrite_parquet_folder
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import CARDS, DATES, PRODUCTS, STORES


def ingest_card_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: PageExtractor = tab_separated_table,
) -> DataFrame:
    """Write the cleaned card records from every page of the card documents to `delivered_cards`."""
    records = parse_card_records(
        read_table(spark, data_dir, "card_documents"), extractor
    )
    return Warehouse(spark, output_dir).replace("delivered_cards", CARDS.load(records))


def extract_register_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: PageExtractor = tab_separated_table,
) -> DataFrame:
    """Write every table cell in the card documents, with its position and column name, to `register_cells`."""
    documents = read_table(spark, data_dir, "card_documents").select(
        "document_id", "pages"
    )
    return overwrite_parquet_folder(
        extract_table_cells(documents, extractor), output_dir, "register_cells"
    )


def ingest_store_api(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the latest valid response per crawl and store, and write it to `crawled_stores`, partitioned by crawl.

    `unanswered_requests` lists the requests in each crawl that never received a valid response.
    """
    api_log = read_table(spark, data_dir, "store_api_log")
    arrival_order = ["fetched_at", "response_id"]
    latest_records = last_per_key(
        extract_store_records(api_log, "crawl_id", *arrival_order),
        ["crawl_id", "store_number"],
        arrival_order,
    )
    stores = STORES.load(latest_records.drop(*arrival_order)).hint(
        "rebalance", "crawl_id"
    )
    failed_requests = (
        decode_store_responses(api_log)
        .groupBy("crawl_id", "request_path")
        .agg(
            F.count("record").alias("usable"),
            F.count("*").alias("response_count"),
            F.max_by("status_code", "response_id").alias("last_status_code"),
        )
        .filter(F.col("usable") == 0)
        .drop("usable")
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("unanswered_requests", failed_requests)
    return overwrite_parquet_folder(
        stores, warehouse.root, "crawled_stores", "crawl_id"
    )


def ingest_product_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Write the cleaned product records from all CSV files to `delivered_products`.

    Records with the wrong number of fields go to `rejected_product_records`. If `loose_files` is set, `data_dir` is
    a folder of CSV files instead of a data folder with landed objects.
    """
    objects = _read_objects(spark, data_dir, CSV, loose_files)
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_all(
        {
            "delivered_products": PRODUCTS.load(
                parse_product_records(objects).drop("modified_at")
            ),
            "rejected_product_records": rejected_product_records(objects),
        }
    )
    return warehouse.read("delivered_products")


def ingest_date_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Write the cleaned sale dates from all JSON files, in either supported layout, to `delivered_date_times`.

    Files that are not valid JSON are listed in `invalid_date_files`. If `loose_files` is set, `data_dir` is a folder
    of JSON files instead of a data folder with landed objects.
    """
    objects = _read_objects(spark, data_dir, JSON, loose_files)
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_all(
        {
            "delivered_date_times": DATES.load(
                parse_date_records(objects).drop("object_id", "modified_at")
            ),
            "invalid_date_files": find_invalid_json(objects),
        }
    )
    return warehouse.read("delivered_date_times")


def ingest_unknown_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned records of all deliveries, keeping columns not in the schema, and return those columns' values.

    Each record kind is written to `<kind>_records` without deduplication. Unknown columns are stored as strings.
    """
    objects, api_log, documents = (
        read_table(spark, data_dir, name)
        for name in ("bucket_objects", "store_api_log", "card_documents")
    )
    cards = extract_table_records(documents.drop("uri"), CARD_COLUMNS, unknown=True)
    sources_by_kind = {
        "product": (
            PRODUCTS.load(parse_product_records(objects, unknown=True)),
            "object_id",
            PRODUCTS.key,
        ),
        "date": (
            read_dates(parse_date_records(objects, unknown=True)),
            "object_id",
            DATES.key,
        ),
        "store": (
            STORES.load(extract_store_records(api_log, "response_id", unknown=True)),
            "response_id",
            STORES.key,
        ),
        "card": (CARDS.rules.read(cards), "document_id", CARDS.key),
    }
    warehouse = Warehouse(spark, output_dir)

    def stage_records(kind: str) -> Snapshot:
        return warehouse.stage(
            f"{kind}_records", pivot_unknown_fields(sources_by_kind[kind][0])
        )

    def unpivot_unknown_columns(kind: str) -> DataFrame:
        records = warehouse.read(f"{kind}_records")
        unknown_values = records.select(
            F.lit(kind),
            *sources_by_kind[kind][1:],
            F.inline(collect_unknown_fields(records)),
        )
        return unknown_values.toDF(
            "record_kind", "source_id", "record_key", "column_name", "raw_value"
        )

    warehouse.commit(*run_concurrently(spark, stage_records, sources_by_kind))
    return union_all([unpivot_unknown_columns(kind) for kind in sources_by_kind])


def route_bucket_objects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Route each object to the reader for its content type, and return the record count per object.

    Raw records are written to `staged_product_records` and `staged_date_records`. Objects with no matching reader
    are listed in `unsupported_objects`; if `strict` is set, they fail the job before any records are written.
    """
    objects = read_table(spark, data_dir, "bucket_objects")
    routes = route_objects(objects.drop("body"))
    is_supported = F.col("reader") != UNSUPPORTED
    warehouse = Warehouse(spark, output_dir)
    unsupported_objects = warehouse.replace(
        "unsupported_objects", routes.filter(~is_supported).drop("reader")
    )
    if strict:
        raise_on_violations(
            unsupported_objects.select("content_type"),
            SourceError,
            "no reader for content type",
        )

    warehouse.replace_all(
        {
            "staged_product_records": parse_product_records(objects),
            "staged_date_records": parse_date_records(objects),
        }
    )
    product_object_ids = warehouse.read("staged_product_records").select("object_id")
    record_counts = (
        product_object_ids.union(
            warehouse.read("staged_date_records").select("object_id")
        )
        .groupBy("object_id")
        .count()
    )
    return routes.join(record_counts, "object_id", "left").select(
        "object_id",
        "bucket",
        "object_key",
        "reader",
        F.when(is_supported, F.zeroifnull("count")).alias("record_count"),
    )


def _read_objects(
    spark: SparkSession, data_dir: str, content_type: str, loose_files: bool
) -> DataFrame:
    if loose_files:
        return read_folder_objects(spark, data_dir, content_type)
    return read_table(spark, data_dir, "bucket_objects").filter(
        F.col("content_type") == content_type
    )
