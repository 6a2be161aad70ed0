"""Profile the raw tables and report the rows that cleaning drops and the values it cannot parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_layout, parse_date, parse_date_with_format
from tillhouse.functions.identifiers import passes_luhn
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.rows import (
    drop_null_keys,
    create_literal_df,
    stack_columns,
    union_all,
)
from tillhouse.sources.landed import read_table, read_table_with_extra_columns
from tillhouse.warehouse.rules import CARD_RULES, USER_RULES, parsed
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import DIMENSIONS, TABLES

PLACEHOLDERS = ("NULL", "N/A", "")


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, placeholders, distinct values and lengths of every string column before cleaning."""
    table_columns, unpivoted_dfs = [], []
    for table in TABLES:
        raw_df = read_table(spark, data_dir, table.source)
        string_cols = {
            name: F.col(name) for name, dtype in raw_df.dtypes if dtype == "string"
        }
        table_columns += [(table.source, name) for name in string_cols]
        unpivoted_dfs.append(
            raw_df.select(
                F.lit(table.source).alias("table_name"),
                stack_columns(string_cols, "column_name", "value"),
            )
        )

    value, row_count = F.col("value"), F.col("count")
    value_counts_df = (
        union_all(unpivoted_dfs).groupBy("table_name", "column_name", "value").count()
    )
    # Add a name-only row per column so that columns of empty tables still appear in the profile.
    column_names_df = create_literal_df(
        spark, table_columns, "table_name string, column_name string"
    )
    return (
        union_all([value_counts_df, column_names_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_count"),
            F.zeroifnull(F.sum(F.when(value.isin(*PLACEHOLDERS), row_count))).alias(
                "placeholder_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("shortest"),
            F.max(F.length(value)).alias("longest"),
        )
    )


def quarantine_junk_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that cleaning drops to `<source>_junk` and count them by the value that failed the filter."""
    rules_by_table = {f"{table.source}_junk": table.rules for table in DIMENSIONS}
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_all(
        {
            name: rules.junk_rows(
                read_table_with_extra_columns(spark, data_dir, rules.source)
            )
            for name, rules in rules_by_table.items()
        }
    )
    rejected_dfs = [
        warehouse.read(name).select(
            F.lit(rules.source).alias("table_name"),
            F.col(rules.filter.column).alias("deciding_value"),
        )
        for name, rules in rules_by_table.items()
    ]
    return (
        union_all(rejected_dfs)
        .groupBy("table_name", "deciding_value")
        .agg(F.count("*").alias("row_count"))
    )


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would fail a strict load, with its row count."""
    return union_all(
        [
            table.rules.unreadable(read_table(spark, data_dir, table.source)).select(
                F.lit(table.source).alias("table_name"), "*"
            )
            for table in TABLES
        ]
    )


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats used in each date column and count the dates with an ambiguous day/month order."""
    unpivoted_dfs = []
    for table in TABLES:
        date_cols = {
            name: F.col(name)
            for name, parser in table.rules.required.items()
            if parser is parse_date
        }
        if date_cols:
            valid_df = table.rules.real_rows(read_table(spark, data_dir, table.source))
            unpivoted_dfs.append(
                valid_df.select(stack_columns(date_cols, "column_name", "text"))
            )

    text, row_count = F.col("text"), F.col("count")
    date_format = F.coalesce(
        parsed("text", date_layout),
        F.when(text.isNull(), "missing").otherwise("unreadable"),
    )
    is_ambiguous = parse_date_with_format(text, "M/d/yyyy") != parse_date_with_format(
        text, "d/M/yyyy"
    )
    # Dates have low cardinality, so aggregating first leaves few strings to parse.
    value_counts_df = union_all(unpivoted_dfs).groupBy("column_name", "text").count()
    return (
        value_counts_df.withColumns(
            {"layout": date_format, "date": parsed("text", parse_date)}
        )
        .groupBy("column_name", "layout")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
            F.sum(F.when(is_ambiguous, row_count).otherwise(0)).alias(
                "ambiguous_count"
            ),
        )
    )


def phone_outcomes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, discarded and kept phone numbers per country. Only UK formats are accepted."""
    raw_df = read_table(spark, data_dir, USER_RULES.source).select(
        "country_code", "phone_number"
    )
    users_df = USER_RULES.read(raw_df.withColumn("given", F.isnotnull("phone_number")))
    has_raw_phone = F.col("given")
    return users_df.groupBy("country_code").agg(
        F.count_if(~has_raw_phone).alias("missing_count"),
        F.count_if(has_raw_phone & F.isnull("phone_number")).alias("discarded_count"),
        F.count("phone_number").alias("kept_count"),
        F.count_distinct("phone_number").alias("distinct_kept"),
    )


def card_checksum_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of distinct cards that pass the Luhn check, by provider and card number length."""
    raw_df = read_table(spark, data_dir, CARD_RULES.source).select(
        "card_provider", "card_number"
    )
    cards_df = drop_null_keys(CARD_RULES.read(raw_df), "card_number").withColumn(
        "valid", parsed("card_number", passes_luhn)
    )
    return (
        cards_df.distinct()
        .groupBy("card_provider", F.length("card_number").alias("digit_count"))
        .agg(F.count("*").alias("card_count"), F.count_if("valid").alias("valid_count"))
        .withColumn(
            "valid_share", safe_divide(F.col("valid_count"), F.col("card_count"))
        )
    )
