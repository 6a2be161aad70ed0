"""Reporting view of the star schema: the order line fact table and dimensions with unique keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import KeyViolationError
from tillhouse.functions.dates import assemble_timestamp
from tillhouse.functions.identifiers import pack_key
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.operators.rows import drop_null_keys, all_not_null
from tillhouse.operators.schema import FOREIGN_KEY, PRIMARY_KEY
from tillhouse.operators.winners import first_per_key
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.cleaning import read_dates
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import (
    CARDS,
    DATES,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STORES,
    TABLES,
    USERS,
    Table,
)

# The store type under which web sales are recorded.
WEB_PORTAL = "Web Portal"


def sales_channel() -> Column:
    """Map `store_type` to `Web` or `Offline`, aliased as `location`."""
    return (
        F.when(F.col("store_type") == WEB_PORTAL, "Web")
        .otherwise("Offline")
        .alias("location")
    )


def line_amount() -> Column:
    """Return quantity times price, without rounding. Order lines have no price; it comes from the product dimension."""
    return F.col("product_quantity") * F.col("product_price")


def sale_timestamp() -> Column:
    """Build a timestamp from the date dimension's columns, or null if they do not form a valid one."""
    return assemble_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")
    )


def is_audited(warehouse: Warehouse, table: Table) -> bool:
    """Return whether a stored table has the constraint metadata that is set only after its key audit passes."""
    schema = warehouse.snapshot(table.name).schema
    constraints = (
        {table.key: PRIMARY_KEY}
        if table.key
        else {dimension.key: FOREIGN_KEY for dimension in DIMENSIONS}
    )
    return all(
        schema[key].metadata.get(constraint) for key, constraint in constraints.items()
    )


def is_published(warehouse: Warehouse) -> bool:
    """Return whether every star schema table exists in the warehouse and has passed its key audit."""
    return all(
        table.name in warehouse and is_audited(warehouse, table) for table in TABLES
    )


class StarSchema:
    """The six star schema tables, read from a published warehouse or cleaned on the fly from a raw export.

    An export may contain duplicate keys, in which case the first row per key is used.
    """

    def __init__(self, table_loader: Callable[[Table], DataFrame], keys_hold: bool):
        self.rows = table_loader
        self._keys_hold = keys_hold
        self._hot: dict[str, dict] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StarSchema:
        """Open the published star schema if `path` is a warehouse, otherwise the raw export at that path."""
        warehouse = Warehouse(spark, path)
        if ORDERS.name not in warehouse:
            return cls.of_export(spark, path)

        def load_published_table(table: Table) -> DataFrame:
            if not is_audited(warehouse, table):
                raise KeyViolationError(
                    f"{table.name} was stored without a check of its keys; build the warehouse"
                )
            return warehouse.read(table.name)

        return cls(load_published_table, keys_hold=True)

    @classmethod
    def of_export(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Open the raw export in `data_dir`. Exact duplicates are kept, since deduplicating by key removes them later."""
        cleaner_overrides = {DATES: read_dates, CARDS: CARDS.rules.read}

        def load_cleaned_table(table: Table) -> DataFrame:
            return cleaner_overrides.get(table, table.clean)(
                read_table(spark, data_dir, table.source)
            )

        return cls(load_cleaned_table, keys_hold=False)

    def packed(self) -> StarSchema:
        """Return a view with `date_uuid` and `user_uuid` encoded by `pack_key`, for jobs that shuffle those keys."""

        def load_packed_table(table: Table) -> DataFrame:
            uuid_keys = [
                key
                for key in (DATES.key, USERS.key)
                if table is ORDERS or key == table.key
            ]
            return self.rows(table).withColumns(
                {key: pack_key(F.col(key)) for key in uuid_keys}
            )

        return StarSchema(load_packed_table, self._keys_hold)

    @cached_property
    def lines(self) -> DataFrame:
        """All order lines, including duplicates."""
        return self.rows(ORDERS)

    def lines_with(self, *keys: str) -> DataFrame:
        """Return the order lines where all the given keys are non-null."""
        return drop_null_keys(self.lines, *keys)

    def users(self, *columns: str) -> DataFrame:
        """Return `user_uuid` and the given columns, one row per customer."""
        return self._one_per_key(USERS, columns)

    def stores(self, *columns: str) -> DataFrame:
        """Return `store_code` and the given columns, one row per store."""
        return self._one_per_key(STORES, columns)

    def products(self, *columns: str) -> DataFrame:
        """Return `product_code` and the given columns, one row per product."""
        return self._one_per_key(PRODUCTS, columns)

    def card_providers(self) -> DataFrame:
        """Return `card_number` and `card_provider` per card, using the alphabetically first provider on conflict."""
        cards_df = drop_null_keys(self.rows(CARDS), "card_number")
        return cards_df.groupBy("card_number").agg(
            F.min("card_provider").alias("card_provider")
        )

    def sales(self) -> DataFrame:
        """Return `date_uuid` and `sold_at` for each sale with a valid timestamp, using the earliest on conflict."""
        timestamps_df = drop_null_keys(self.rows(DATES), "date_uuid").select(
            "date_uuid", sale_timestamp().alias("sold_at")
        )
        if self._keys_hold:
            return drop_null_keys(timestamps_df, "sold_at")
        return (
            timestamps_df.groupBy("date_uuid")
            .agg(F.min("sold_at").alias("sold_at"))
            .filter(all_not_null("sold_at"))
        )

    def keys(self, table: Table) -> DataFrame:
        """Return the distinct non-null keys of a dimension."""
        keys_df = self.rows(table).select(table.key)
        return (
            keys_df
            if self._keys_hold
            else drop_null_keys(keys_df, table.key).distinct()
        )

    def attach(
        self, lines_df: DataFrame, dimension_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join order lines to a dimension on its first column, salting keys that are skewed in the orders table."""
        salt_column = "row_index" if "row_index" in lines_df.columns else None
        return skew_join(
            lines_df,
            dimension_df,
            dimension_df.columns[0],
            how,
            spread_by=salt_column,
            keys_like=self._hot_keys,
        )

    def priced(self, lines_df: DataFrame, *product_columns: str) -> DataFrame:
        """Join order lines to products and add `amount`, dropping lines without a quantity or price."""
        products_df = self.products("product_price", *product_columns).filter(
            all_not_null("product_price")
        )
        valid_lines_df = lines_df.filter(all_not_null("product_quantity"))
        return self.attach(valid_lines_df, products_df).withColumn(
            "amount", line_amount()
        )

    def dated(self, lines_df: DataFrame) -> DataFrame:
        """Add the sale timestamp to order lines as `sold_at`, dropping lines without one."""
        return self.attach(drop_null_keys(lines_df, "date_uuid"), self.sales())

    def _hot_keys(self, join_key: str) -> dict:
        """Return the cached hot keys for a join key column.

        One scan of the order lines covers all key columns of the same data type, and runs only if a dimension
        cannot be broadcast.
        """
        if join_key not in self._hot:
            dtypes = dict(self.lines.dtypes)
            self._hot |= find_hot_keys(
                self.lines,
                [
                    table.key
                    for table in DIMENSIONS
                    if dtypes[table.key] == dtypes[join_key]
                ],
            )
        return self._hot[join_key]

    def _one_per_key(self, table: Table, columns: tuple[str, ...]) -> DataFrame:
        df = self.rows(table)
        if not self._keys_hold:
            projected_df = df.select(
                *dict.fromkeys((table.key, table.row_number, *columns))
            )
            df = first_per_key(
                drop_null_keys(projected_df, table.key), [table.key], [table.row_number]
            )
        return df.select(table.key, *columns)
