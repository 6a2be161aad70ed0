"""Schemas and readers for raw tables, each landed in the data directory as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import SourceError
from tillhouse.operators.rows import named

SCHEMAS = {
    "legacy_orders": """
        row_index bigint, level_0 bigint, date_uuid string, first_name string, last_name string,
        user_uuid string, card_number bigint, store_code string, product_code string,
        product_quantity bigint, column_1 string""",
    "legacy_users": """
        row_index bigint, first_name string, last_name string, date_of_birth string, address string,
        country_code string, phone_number string, join_date string, user_uuid string""",
    "card_details": """
        card_number string, expiry_date string, card_provider string, date_payment_confirmed string""",
    "store_details": """
        store_number bigint, address string, longitude string, lat string, locality string,
        store_code string, staff_numbers string, opening_date string, store_type string, latitude string,
        country_code string, continent string""",
    "product_details": """
        row_index bigint, product_name string, product_price string, weight string, category string,
        ean string, date_added string, uuid string, removed string, product_code string""",
    "date_details": """
        sale_time string, sale_month string, sale_year string, sale_day string, time_period string,
        date_uuid string""",
    "order_feed": """
        message_id bigint, received_at timestamp_ntz, kind string, row_index bigint, sold_at timestamp_ntz,
        date_uuid string, user_uuid string, card_number bigint, store_code string, product_code string,
        product_quantity bigint""",
    "store_api_log": """
        response_id bigint, crawl_id bigint, request_path string, status_code int,
        fetched_at timestamp_ntz, body string""",
    "bucket_objects": """
        object_id bigint, uri string, content_type string, modified_at timestamp_ntz, body string""",
    "card_documents": """
        document_id bigint, uri string, pages array<string>""",
    "card_pdfs": """
        document_id bigint, uri string, content binary""",
}


def get_declared_schema(name: str) -> StructType:
    """Return the required schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return _load_parquet(spark.read.schema(SCHEMAS[name]), data_dir, name)


def read_table_with_extra_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a raw table's declared columns, followed by any undeclared columns found in the source."""
    declared_schema = get_declared_schema(name)
    extra_fields = [
        field
        for field in _load_parquet(spark.read, data_dir, name).schema
        if field.name.lower() not in declared_schema.names
    ]
    return _load_parquet(
        spark.read.schema(StructType([*declared_schema, *extra_fields])), data_dir, name
    )


def cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast `df` to a raw table's declared schema, keeping any extra columns at the end."""
    declared_schema = get_declared_schema(name)
    if missing := [
        column for column in declared_schema.names if column not in df.columns
    ]:
        raise SourceError(
            f"the source of {name} lacks the columns {', '.join(missing)}"
        )
    extra_columns = [
        named(column) for column in df.columns if column not in declared_schema.names
    ]
    return df.select(
        *(named(field.name).cast(field.dataType) for field in declared_schema),
        *extra_columns,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _load_parquet(reader: DataFrameReader, data_dir: str, name: str) -> DataFrame:
    try:
        return reader.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as exc:
        raise SourceError(
            f"cannot open the raw table {name} in {data_dir}: {exc.getCondition()}"
        ) from exc
