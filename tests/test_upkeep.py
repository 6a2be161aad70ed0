"""Tests for incremental loads and erasure on a published star schema, using synthetic rows and hand-computed results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import collect_sorted_rows
from tests.made_up import make_date_row, make_uuid, write_table, write_tables
from tillhouse.plans.incremental.erasure import erase_lapsed_customers
from tillhouse.plans.incremental.orders import merge_order_feed
from tillhouse.plans.incremental.update import update_warehouse
from tillhouse.plans.reports.business import top_year_months
from tillhouse.streaming.lines import stream_load_orders
from tillhouse.streaming.runner import cache_dimension_view
from tillhouse.streaming.timing import stream_time_between_sales
from tillhouse.warehouse.store import Warehouse

GONE, ACTIVE, NEVER_BOUGHT = map(make_uuid, (10, 11, 12))
PRODUCTS = [
    {"row_index": 0, "product_code": "P", "product_price": "£1", "category": "diy"}
]
DATES = [make_date_row(0, "2015-12-31 23:59:59"), make_date_row(1, "2016-01-01")]


def line(number, quantity, sale=1, **overrides):
    defaults = {
        "row_index": number,
        "date_uuid": make_uuid(sale),
        "product_code": "P",
        "product_quantity": quantity,
    }
    return defaults | overrides


def make_new_order_message(number, **overrides):
    return line(number, 5, **overrides) | {
        "kind": "new",
        "message_id": number,
        "received_at": datetime(2023, 1, 1),
    }


def test_late_arriving_order_line_can_reorder_latest_sale(spark, tmp_path):
    for batch_id, sale_hours in enumerate([[(0, 9), (1, 11), (2, 12)], [(2, 10)]]):
        sale_times = [(sale, datetime(2023, 1, 1, hour)) for sale, hour in sale_hours]
        messages = [
            make_new_order_message(ts.hour, sale=sale, store_code="S", sold_at=ts)
            for sale, ts in sale_times
        ]
        write_table(
            tmp_path / "order_feed.parquet" / f"{batch_id}.parquet",
            "order_feed",
            messages,
        )
        result_df = stream_time_between_sales(spark, str(tmp_path), f"{tmp_path}/out")
    assert result_df.collect() == [
        ("S", 3, datetime(2023, 1, 1, 9), datetime(2023, 1, 1, 11), 3600)
    ]


def test_dimension_cache_refreshes_only_when_source_files_change(spark, tmp_path):
    get_codes = cache_dimension_view(
        spark,
        write_tables(tmp_path, product_details=PRODUCTS),
        lambda star: star.products(),
    )
    assert get_codes() is get_codes()
    new_products = [PRODUCTS[0] | {"product_code": "Q"}]
    write_table(
        tmp_path / "product_details.parquet" / "more.parquet",
        "product_details",
        new_products,
    )
    assert collect_sorted_rows(get_codes()) == [("P",), ("Q",)]


def test_erasure_removes_customers_from_current_files_and_preserves_sales(
    spark, tmp_path
):
    order_lines = [
        line(0, 1, sale=0, user_uuid=GONE, card_number=11111111),
        line(1, 2, date_uuid=None, user_uuid=GONE, card_number=22222222),
        line(2, 4, sale=1, user_uuid=ACTIVE, card_number=22222222),
        line(3, 8, user_uuid=GONE, store_code="?"),
        line(4, 8, card_number=11111111, store_code="?"),
    ]
    users = [GONE, GONE, ACTIVE, NEVER_BOUGHT]
    cards = ["11111111", "?11111111", "22222222"]
    data_dir = write_tables(
        tmp_path / "in",
        legacy_orders=order_lines,
        legacy_users=[
            {"row_index": i, "user_uuid": user, "join_date": "2012-01-01"}
            for i, user in enumerate(users)
        ],
        card_details=[
            {"card_number": card, "card_provider": "Maestro"} for card in cards
        ],
        product_details=PRODUCTS,
        date_details=DATES,
    )
    root = f"{tmp_path}/out"
    erased_rows = set(erase_lapsed_customers(spark, data_dir, root).collect())
    assert erased_rows == {
        (GONE, 2, datetime(2015, 12, 31, 23, 59, 59), 1),
        (NEVER_BOUGHT, 0, None, 0),
    }
    assert collect_sorted_rows(top_year_months(spark, root)) == [
        (1.0, 2015, 12),
        (4.0, 2016, 1),
    ]

    warehouse = Warehouse(spark, root)
    folders_to_expire = tuple(
        row.folder for row in warehouse.read("folders_to_expire").collect()
    )
    current_files = [
        file
        for file in Path(root).rglob("*.parquet")
        if not str(file).startswith(folders_to_expire)
    ]
    content = str([pq.ParquetFile(file).read().to_pylist() for file in current_files])
    assert GONE not in content and "11111111" not in content and "22222222" in content
    assert (
        warehouse.read("orders_table").count() == 3
        and warehouse.read("orders_table_quarantine").count() == 2
    )

    assert erase_lapsed_customers(spark, data_dir, root).isEmpty()
    assert Warehouse(spark, root).locations("orders_table") == warehouse.locations(
        "orders_table"
    )
