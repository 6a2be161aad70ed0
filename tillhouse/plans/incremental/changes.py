"""Stage the changes that the deliveries in a data folder make to a stored table.

Each `stage_*` function writes only the changed rows. It returns the table's new snapshot, followed by the snapshots
of the state tables that track delivered records, which makes reapplying the same input idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import bloom_prefilter_by_keys
from tillhouse.operators.rows import conform_to_schema, all_not_null, union_all
from tillhouse.operators.winners import first_per_key
from tillhouse.plans.incremental.decisions import (
    ARRIVAL_ORDER,
    DedupRule,
    MergeResult,
    decide,
    stands,
)
from tillhouse.session import materialize
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.cleaning import read_dates
from tillhouse.warehouse.deliveries import (
    parse_card_records,
    parse_date_records,
    parse_product_records,
    extract_store_records,
)
from tillhouse.warehouse.star import sale_timestamp
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    ORDERS,
    PRODUCTS,
    STORES,
    delivered_table_name,
    inserted_keys_table_name,
    quarantine_table_name,
)

# Sort columns that determine the latest product record.
RECORD_ORDER = ("modified_at", "object_id", "row_index")
LATEST_PRODUCT_RULE = DedupRule(["product_code"], RECORD_ORDER)


def build_card_dedup_rule() -> DedupRule:
    """Build the rule that keeps the most recently confirmed record per card number, preferring documents on ties."""
    confirmed_date = F.col("date_payment_confirmed")
    tiebreakers = [
        F.col("origin") == "export",
        "card_provider",
        F.isnull("expiry_date"),
        "expiry_date",
    ]
    return DedupRule(
        ["card_number"],
        [confirmed_date.isNull(), -F.unix_date(confirmed_date), *tiebreakers],
        lowest=True,
    )


def stage_products(warehouse: Warehouse, data_dir: str, name: str) -> list[Snapshot]:
    """Stage a full-row upsert of the latest delivered record for each product code."""
    records = PRODUCTS.load(
        parse_product_records(read_table(warehouse.spark, data_dir, "bucket_objects"))
    )
    merge_result = LATEST_PRODUCT_RULE.decide(
        records, warehouse, delivered_table_name(name)
    )
    new_codes = _filter_new_keys(
        merge_result.made.select(PRODUCTS.key), warehouse, name, PRODUCTS.key
    )
    return [
        warehouse.stage_changes(name, [PRODUCTS.key], merge_result.made),
        merge_result.snapshot,
        warehouse.stage_append(inserted_keys_table_name(name), new_codes),
    ]


def stage_cards(warehouse: Warehouse, data_dir: str, name: str) -> list[Snapshot]:
    """Stage a card upsert, deduplicating across delivered cards, stored cards and duplicates the build quarantined."""
    delivered = CARDS.load(
        parse_card_records(read_table(warehouse.spark, data_dir, "card_documents"))
    )
    quarantined = warehouse.read_like(quarantine_table_name(name), delivered).drop(
        "reason"
    )
    candidates = materialize(
        union_all(
            [_with_origin("document", delivered), _with_origin("export", quarantined)]
        )
    )
    card_numbers = candidates.select(CARDS.key).distinct()
    stored = warehouse.read(name, card_numbers).join(
        card_numbers, CARDS.key, "left_semi"
    )
    merge_result = build_card_dedup_rule().decide(
        union_all([candidates, _with_origin("export", stored)]),
        warehouse,
        delivered_table_name(name),
    )
    return [
        warehouse.stage_changes(name, [CARDS.key], merge_result.made),
        merge_result.snapshot,
    ]


def stage_stores(warehouse: Warehouse, data_dir: str, name: str) -> list[Snapshot]:
    """Stage a full-row upsert for each store code, using the latest API response for its lowest store number."""
    arrival_order = ("fetched_at", "response_id")
    records = STORES.load(
        extract_store_records(
            read_table(warehouse.spark, data_dir, "store_api_log"), *arrival_order
        )
    )
    merge_result = DedupRule(
        [STORES.key], [-F.col("store_number"), *arrival_order]
    ).decide(records, warehouse, delivered_table_name(name))
    return [
        warehouse.stage_changes(name, [STORES.key], merge_result.made),
        merge_result.snapshot,
    ]


def stage_dates(warehouse: Warehouse, data_dir: str, name: str) -> list[Snapshot]:
    """Stage an append of each new sale with its earliest delivered timestamp. Existing rows are never updated."""
    records = read_dates(
        parse_date_records(read_table(warehouse.spark, data_dir, "bucket_objects"))
    )
    candidates = records.withColumn("sold_at", sale_timestamp()).filter(
        all_not_null("date_uuid", "sold_at")
    )
    earliest = materialize(
        first_per_key(
            candidates, ["date_uuid"], ["sold_at", "object_id", "time_period"]
        )
    )
    new_dates = materialize(_filter_new_keys(earliest, warehouse, name, "date_uuid"))
    return [
        warehouse.stage_append(
            name, conform_to_schema(new_dates, warehouse.snapshot(name).schema)
        ),
        warehouse.stage_append(
            inserted_keys_table_name(name),
            new_dates.select("date_uuid", "sold_at", "time_period", "object_id"),
        ),
    ]


def stage_lines(warehouse: Warehouse, data_dir: str, name: str) -> list[Snapshot]:
    """Stage the order feed's inserts, updates and deletes without checking foreign keys."""
    merge_result = resolve_line_changes(
        read_table(warehouse.spark, data_dir, "order_feed"), warehouse, name
    )
    upserts = ORDERS.load(merge_result.made.filter(stands()))
    deletes = merge_result.made.filter(~stands())
    return [
        warehouse.stage_changes(name, ["row_index"], upserts, deletes),
        merge_result.snapshot,
    ]


def resolve_line_changes(
    feed: DataFrame, warehouse: Warehouse, name: str
) -> MergeResult:
    """Find the feed messages to apply to table `name`. The state table stores no customer or card identifiers."""
    return decide(
        feed,
        warehouse,
        delivered_table_name(name),
        remember=["row_index", "kind", *ARRIVAL_ORDER],
    )


def _filter_new_keys(
    df: DataFrame, warehouse: Warehouse, name: str, key: str
) -> DataFrame:
    return df.join(
        bloom_prefilter_by_keys(warehouse.read(name).select(key), df, key).distinct(),
        key,
        "left_anti",
    )


def _with_origin(origin: str, cards: DataFrame) -> DataFrame:
    return cards.withColumn("origin", F.lit(origin))
