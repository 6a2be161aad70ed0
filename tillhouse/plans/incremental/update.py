"""Apply deliveries to the published star schema, preserving its key constraints and exposing the changes to reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import bloom_prefilter_by_keys
from tillhouse.operators.rows import conform_to_schema, create_empty_df, union_all
from tillhouse.plans.building.audit import audit_tables
from tillhouse.plans.building.build import published_warehouse, with_reasons
from tillhouse.plans.building.conform import with_widths
from tillhouse.plans.building.run import store_reports
from tillhouse.plans.incremental import changes
from tillhouse.plans.incremental.decisions import stands
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.star import StarSchema, is_published, line_amount
from tillhouse.warehouse.store import Snapshot, Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    DATES,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STORES,
    TABLES,
    Table,
    quarantine_table_name,
)

DELIVERY_STAGERS = {
    DATES: changes.stage_dates,
    CARDS: changes.stage_cards,
    STORES: changes.stage_stores,
    PRODUCTS: changes.stage_products,
    ORDERS: changes.stage_lines,
}


def update_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all deliveries to the published star schema, refresh its reports, and return each order line's status.

    The export is read only if `output_dir` has no published star schema yet. Each line is either `quarantined` or
    enriched with its sale time, store type, card provider and amount from the updated dimensions.
    """
    warehouse = published_warehouse(spark, data_dir, output_dir)
    update_star(warehouse, data_dir, DELIVERY_STAGERS)
    store_reports(warehouse)

    star = StarSchema.open(spark, warehouse.root).packed()
    lines = star.lines
    # Join the smallest dimension first, so its join key is dropped before a larger one forces a shuffle.
    for dimension in (
        star.stores("store_type"),
        star.products("product_price"),
        star.card_providers(),
        star.sales(),
    ):
        lines = star.attach(lines, dimension, "left")
    detail_columns = (
        "sold_at",
        "store_type",
        "card_provider",
        line_amount().alias("amount"),
    )
    quarantined = warehouse.read(quarantine_table_name(ORDERS.name)).select(
        "row_index", F.lit(True).alias("quarantined")
    )
    return union_all(
        [
            lines.select(
                "row_index", F.lit(False).alias("quarantined"), *detail_columns
            ),
            quarantined,
        ]
    )


def update_table(
    warehouse: Warehouse,
    data_dir: str,
    table: Table,
    standalone_name: str,
    load_export: Callable[[], DataFrame],
) -> str:
    """Apply one table's deliveries, and return the name of the updated table.

    If the warehouse is published, the target is the star schema's own table. Otherwise it is `standalone_name`,
    initialized from `load_export` on the first run.
    """
    if is_published(warehouse):
        update_star(warehouse, data_dir, [table])
        return table.name
    if standalone_name not in warehouse:
        warehouse.replace(standalone_name, load_export())
    warehouse.commit(*DELIVERY_STAGERS[table](warehouse, data_dir, standalone_name))
    return standalone_name


def update_star(warehouse: Warehouse, data_dir: str, tables: Collection[Table]) -> None:
    """Apply the deliveries for `tables` in one atomic commit, provided that all ten key constraints hold."""
    spark, staged = warehouse.spark, {}

    def stage_deliveries(table: Table) -> None:
        staged.update(
            {
                snapshot.name: snapshot
                for snapshot in DELIVERY_STAGERS[table](warehouse, data_dir, table.name)
            }
        )

    def scan_latest(selected_tables: Collection[Table]) -> dict[Table, DataFrame]:
        return {
            table: warehouse.scan(
                staged.get(table.name) or warehouse.snapshot(table.name)
            )
            for table in selected_tables
        }

    def prepare_for_reading(table: Table) -> None:
        staged[table.name] = warehouse.stage_for_reading(staged[table.name])

    def update_column_widths(table: Table) -> None:
        staged[table.name] = with_widths(table, staged[table.name], warehouse)

    target_dimensions = [table for table in DIMENSIONS if table in tables]
    run_concurrently(spark, stage_deliveries, target_dimensions)
    feed = read_table(spark, data_dir, "order_feed") if ORDERS in tables else None
    line_snapshots = stage_validated_lines(
        warehouse, feed, scan_latest(target_dimensions)
    )
    staged.update({snapshot.name: snapshot for snapshot in line_snapshots})
    changed_tables = [table for table in TABLES if table.name in staged]
    run_concurrently(spark, prepare_for_reading, changed_tables)
    audit_tables(scan_latest(TABLES), enforce=True)
    run_concurrently(spark, update_column_widths, changed_tables)
    warehouse.commit(*staged.values())


def stage_validated_lines(
    warehouse: Warehouse,
    feed: DataFrame | None,
    changed_dimensions: Mapping[Table, DataFrame],
) -> list[Snapshot]:
    """Validate the feed's lines, and revalidate quarantined lines if a dimension changed. Stage only the changes.

    Dimension keys are never deleted here, so the other published lines do not need to be read.
    """
    quarantine_table = quarantine_table_name(ORDERS.name)
    key = ["row_index"]
    quarantined = warehouse.read(quarantine_table).withColumnRenamed(
        "reason", "_before"
    )
    candidates = (
        quarantined
        if changed_dimensions
        else create_empty_df(warehouse.spark, quarantined.schema)
    )
    cancelled_keys = candidates.select(key).limit(0)
    state_snapshots = []
    if feed is not None:
        line_changes, _, state_snapshot = changes.resolve_line_changes(
            feed, warehouse, ORDERS.name
        )
        upserts = conform_to_schema(
            ORDERS.load(line_changes.filter(stands())).withColumn(
                "_before", F.lit("new")
            ),
            quarantined.schema,
        )
        candidates = upserts.unionByName(
            candidates.join(line_changes, key, "left_anti")
        )
        cancelled_keys = line_changes.filter(~stands()).select(key)
        state_snapshots = [state_snapshot]

    candidates = materialize(candidates)
    dimensions = {table: warehouse.read(table.name) for table in DIMENSIONS} | dict(
        changed_dimensions
    )
    filtered_dimensions = {
        table: bloom_prefilter_by_keys(df, candidates, table.key)
        for table, df in dimensions.items()
    }
    validated = with_reasons(candidates, filtered_dimensions, "row_index")
    changed_lines = materialize(
        validated.filter(~F.col("reason").eqNullSafe(F.col("_before")))
    )
    valid_lines = changed_lines.filter(F.isnull("reason"))
    invalid_lines = changed_lines.filter(F.isnotnull("reason"))
    return [
        warehouse.stage_changes(
            ORDERS.name,
            key,
            valid_lines,
            invalid_lines.select(key).union(cancelled_keys),
        ),
        warehouse.stage_changes(
            quarantine_table,
            key,
            invalid_lines,
            valid_lines.select(key).union(cancelled_keys),
        ),
        *state_snapshots,
    ]
