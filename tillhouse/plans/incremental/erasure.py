"""Erase the personal data of lapsed customers while preserving sales totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import conform_to_schema, create_literal_df, all_not_null
from tillhouse.plans.building.audit import audit_tables
from tillhouse.plans.building.build import published_warehouse
from tillhouse.session import materialize, get_scratch_root, run_concurrently
from tillhouse.warehouse.folder import HadoopFolder
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    ORDERS,
    TABLES,
    USERS,
    delivered_table_name,
    quarantine_table_name,
)

CARD_FIELDS = ("card_number", "valid_card_number")


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2016, 1, 1),
) -> DataFrame:
    """Erase from the published star schema customers who joined before `cutoff` and have no purchases on or after it.

    Their order lines are kept with the customer and card columns set to null, and cards that no other line uses are
    deleted. The same applies to the quarantine tables. Returns the line count, last sale time and number of deleted
    cards for each erased customer.

    The tables are fully rewritten, because an incremental change would leave the data in the current files.
    `folders_to_expire` lists the superseded files and temporary copies that may still contain it. Source data is not
    modified, so rebuilding from it restores the customers. The star schema is built first if it does not exist.
    """
    warehouse = published_warehouse(spark, data_dir, output_dir)
    star = StarSchema.open(spark, warehouse.root)
    dated_lines = star.attach(star.lines, star.sales(), "left")
    card_usage = materialize(
        dated_lines.groupBy("user_uuid", "card_number").agg(
            F.count("*").alias("lines"), F.max("sold_at").alias("last_sale")
        )
    )
    lapsed_customers = materialize(_find_lapsed_customers(star, card_usage, cutoff))
    card_usage = skew_join(
        card_usage,
        _flag_erased_keys(lapsed_customers, "user_uuid"),
        "user_uuid",
        "left",
        spread_by="card_number",
    )
    card_flags = card_usage.groupBy("card_number").agg(
        F.every(F.isnotnull("_erased")).alias("only_theirs")
    )
    cards_to_erase = materialize(
        card_flags.filter(all_not_null("card_number") & F.col("only_theirs")).select(
            "card_number"
        )
    )

    if not lapsed_customers.isEmpty():
        _erase_from_tables(
            warehouse, lapsed_customers.select("user_uuid"), cards_to_erase
        )
    card_counts = (
        skew_join(card_usage, cards_to_erase, "card_number", spread_by="user_uuid")
        .groupBy("user_uuid")
        .count()
    )
    erased_customers = lapsed_customers.join(card_counts, "user_uuid", "left")
    warehouse.replace("folders_to_expire", _list_folders_to_expire(warehouse))
    return erased_customers.select(
        *lapsed_customers.columns, F.zeroifnull("count").alias("cards_deleted")
    )


def _find_lapsed_customers(
    star: StarSchema, card_usage: DataFrame, cutoff: date
) -> DataFrame:
    purchases = card_usage.groupBy("user_uuid").agg(
        F.sum("lines").alias("lines"), F.max("last_sale").alias("last_sale")
    )
    joined_before_cutoff = (
        star.users("join_date")
        .filter(F.col("join_date") < cutoff)
        .join(purchases, "user_uuid", "left")
    )
    lapsed_customers = joined_before_cutoff.filter(
        F.isnull("last_sale") | (F.col("last_sale").cast("date") < cutoff)
    )
    return lapsed_customers.select(
        "user_uuid", F.zeroifnull("lines").alias("line_count"), "last_sale"
    )


def _erase_from_tables(
    warehouse: Warehouse, users: DataFrame, cards: DataFrame
) -> None:
    """Rewrite all tables that reference the customers or cards, and commit atomically if the key constraints hold."""
    scrubbed = {}
    for table, erased_keys in ((USERS, users), (CARDS, cards)):
        for name in {
            table.name,
            quarantine_table_name(table.name),
            delivered_table_name(table.name),
        } & set(warehouse.tables()):
            scrubbed[name] = skew_join(
                warehouse.read(name), erased_keys, table.key, "left_anti"
            )
    for name in (ORDERS.name, quarantine_table_name(ORDERS.name)):
        scrubbed[name] = _nullify_erased_columns(
            warehouse.read(name), users, ("user_uuid", *CARD_FIELDS)
        )
    # Only a quarantined line can reference an erased card without also referencing an erased customer.
    scrubbed[quarantine_table_name(ORDERS.name)] = _nullify_erased_columns(
        scrubbed[quarantine_table_name(ORDERS.name)], cards, CARD_FIELDS
    )

    def stage_table(name: str) -> Snapshot:
        schema = warehouse.snapshot(name).schema
        return replace(
            warehouse.stage(name, conform_to_schema(scrubbed[name], schema)),
            schema=schema,
        )

    staged = dict(
        zip(scrubbed, run_concurrently(warehouse.spark, stage_table, scrubbed))
    )
    star_tables = {
        table: warehouse.scan(staged.get(table.name) or warehouse.snapshot(table.name))
        for table in TABLES
    }
    audit_tables(star_tables, enforce=True)
    warehouse.commit(*staged.values())


def _nullify_erased_columns(
    lines: DataFrame, erased_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set `columns` to null on lines that match `erased_keys`, using the first column as the join key."""
    flagged = skew_join(
        lines,
        _flag_erased_keys(erased_keys, columns[0]),
        columns[0],
        "left",
        spread_by="row_index",
    )
    return flagged.withColumns(
        {name: F.when(F.isnull("_erased"), F.col(name)) for name in columns}
    ).drop("_erased")


def _flag_erased_keys(erased_keys: DataFrame, key: str) -> DataFrame:
    return erased_keys.select(key, F.lit(True).alias("_erased"))


def _list_folders_to_expire(warehouse: Warehouse) -> DataFrame:
    """List superseded data folders, staged sources, and scratch folders left by any Spark application."""
    rows = [(folder, "replaced") for folder in warehouse.superseded()]
    for parent, kind in (
        (f"{warehouse.root}/_staging", "staged source"),
        (get_scratch_root(warehouse.spark), "scratch"),
    ):
        rows += [
            (f"{parent}/{child}", kind)
            for child in HadoopFolder(warehouse.spark, parent).children("")
        ]
    return create_literal_df(warehouse.spark, rows, "folder string, kind string")
