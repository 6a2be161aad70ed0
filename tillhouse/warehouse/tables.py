"""Star schema table definitions: the source, key and target column types of each table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.schema import cast_columns
from tillhouse.warehouse import cleaning, rules


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    A dimension's `key` is its primary key and a foreign key in the orders table. If the source has duplicate keys,
    the row with the lowest `row_number` is kept.
    """

    name: str
    rules: rules.SourceRules
    clean: Callable[[DataFrame], DataFrame]
    types: Mapping[str, str]
    key: str | None = None
    row_number: str | None = None

    @property
    def source(self) -> str:
        """The name of the raw source table."""
        return self.rules.source

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Clean the raw rows and cast the columns to their target types."""
        # The cleaning functions already normalize UUIDs, so skip those columns to avoid processing them twice.
        types_to_cast = {
            name: type_name
            for name, type_name in self.types.items()
            if type_name != "UUID"
        }
        return cast_columns(self.clean(raw_df), types_to_cast)


ORDERS = Table(
    "orders_table",
    rules.ORDER_RULES,
    cleaning.clean_orders,
    types={
        "date_uuid": "UUID",
        "user_uuid": "UUID",
        "card_number": "VARCHAR",
        "store_code": "VARCHAR",
        "product_code": "VARCHAR",
        "product_quantity": "SMALLINT",
    },
)
DATES = Table(
    "dim_date_times",
    rules.DATE_RULES,
    cleaning.clean_dates,
    types={
        "month": "VARCHAR",
        "year": "VARCHAR",
        "day": "VARCHAR",
        "time_period": "VARCHAR",
        "date_uuid": "UUID",
    },
    key="date_uuid",
)
USERS = Table(
    "dim_users",
    rules.USER_RULES,
    cleaning.clean_users,
    types={
        "first_name": "VARCHAR(255)",
        "last_name": "VARCHAR(255)",
        "date_of_birth": "DATE",
        "country_code": "VARCHAR",
        "join_date": "DATE",
        "user_uuid": "UUID",
    },
    key="user_uuid",
    row_number="row_index",
)
CARDS = Table(
    "dim_card_details",
    rules.CARD_RULES,
    cleaning.clean_cards,
    types={
        "card_number": "VARCHAR",
        "expiry_date": "VARCHAR",
        "date_payment_confirmed": "DATE",
    },
    key="card_number",
)
STORES = Table(
    "dim_store_details",
    rules.STORE_RULES,
    cleaning.clean_stores,
    types={
        "longitude": "FLOAT",
        "locality": "VARCHAR(255)",
        "store_code": "VARCHAR",
        "staff_numbers": "SMALLINT",
        "opening_date": "DATE",
        "store_type": "VARCHAR(255)",
        "latitude": "FLOAT",
        "country_code": "VARCHAR",
        "continent": "VARCHAR(255)",
    },
    key="store_code",
    row_number="store_number",
)
PRODUCTS = Table(
    "dim_products",
    rules.PRODUCT_RULES,
    cleaning.clean_products,
    types={
        "product_price": "MONEY",
        "weight": "FLOAT",
        "ean": "VARCHAR",
        "date_added": "DATE",
        "uuid": "UUID",
        "product_code": "VARCHAR",
        "weight_class": "VARCHAR(14)",
    },
    key="product_code",
    row_number="row_index",
)

DIMENSIONS = (DATES, USERS, CARDS, STORES, PRODUCTS)
TABLES = (ORDERS, *DIMENSIONS)


def quarantine_table_name(name: str) -> str:
    """Return the name of the table of rows that violate a key constraint of table `name`, each with its `reason`."""
    return f"{name}_quarantine"


def delivered_table_name(name: str) -> str:
    """Return the name of the table of delivered records that determine rows in table `name`."""
    return f"{name}_delivered"


def inserted_keys_table_name(name: str) -> str:
    """Return the name of the table of keys that deliveries have inserted into table `name`."""
    return f"{name}_inserted"
