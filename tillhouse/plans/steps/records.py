"""Raw records parsed from delivered files, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rows import union_all
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.deliveries import (
    parse_card_records,
    parse_date_records,
    parse_product_records,
)
from tillhouse.warehouse.folder import overwrite_parquet_folder


def raw_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table rows from all card documents."""
    return parse_card_records(read_table(spark, data_dir, "card_documents"))


def raw_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records from all product files."""
    return parse_product_records(read_table(spark, data_dir, "bucket_objects"))


def raw_date_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records from all date files."""
    return parse_date_records(read_table(spark, data_dir, "bucket_objects"))


def all_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exported product rows, which have no source file, with the records from all product files."""
    return union_all(
        [
            read_table(spark, data_dir, "product_details"),
            raw_product_records(spark, data_dir),
        ]
    )


def stage_card_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace `staged_card_records` with the raw cards from the export and all card documents."""
    cards_df = read_table(spark, data_dir, "card_details").unionByName(
        raw_card_records(spark, data_dir)
    )
    return overwrite_parquet_folder(cards_df, output_dir, "staged_card_records")
