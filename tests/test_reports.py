"""Edge-case tests for the reports, using synthetic rows and hand-computed expected results."""

from datetime import datetime, timedelta

from tests.compare import get_query_plan, collect_sorted_rows
from tests.made_up import make_date_row, make_uuid, write_tables
from tillhouse.plans.analysis.products import product_abc_classes
from tillhouse.plans.analysis.sales import export_sales_wide, sales_cube
from tillhouse.plans.analysis.stores import store_productivity, store_trailing_sales
from tillhouse.plans.reports import business, drilldowns
from tillhouse.streaming.timing import stream_customer_visits
from tillhouse.streaming.totals import stream_hourly_sales

NOON = datetime(2023, 1, 2, 12)


def write_sales_tables(data_dir, sales, stores=(), price="£1"):
    """Write source tables for a single product from (timestamp, store code, quantity) sales tuples."""
    return write_tables(
        data_dir,
        product_details=[
            {
                "row_index": 0,
                "product_code": "P",
                "product_price": price,
                "category": "diy",
            }
        ],
        store_details=[{"store_number": i, **store} for i, store in enumerate(stores)],
        date_details=[make_date_row(i, sale[0]) for i, sale in enumerate(sales)],
        legacy_orders=[
            dict(
                row_index=i,
                date_uuid=make_uuid(i),
                product_code="P",
                store_code=code,
                product_quantity=quantity,
            )
            for i, (_, code, quantity) in enumerate(sales)
        ],
    )


def test_sales_without_store_count_only_in_share_denominator(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-01-01", "S", 75), ("2020-01-01", None, 25)],
        [{"store_code": "S"}],
    )
    assert collect_sorted_rows(business.sales_share_by_store_type(spark, data_dir)) == [
        (None, 75.0, 75.0)
    ]


def test_share_is_null_when_grand_total_is_zero(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-01-01", "S", 5), ("2020-01-01", None, -5)],
        [{"store_code": "S"}],
    )
    assert collect_sorted_rows(business.sales_share_by_store_type(spark, data_dir)) == [
        (None, 5.0, None)
    ]


def test_best_month_is_ranked_within_its_year(spark, tmp_path):
    sales = [
        ("2020-01-01", "S", 100),
        ("2020-02-01", "S", 50),
        ("2021-01-01", "S", 50),
        ("2021-03-01", "S", 50),
    ]
    data_dir = write_sales_tables(tmp_path, sales)
    best_months = [(100.0, 2020, 1), (50.0, 2021, 1), (50.0, 2021, 3)]
    assert business.best_month_per_year(spark, data_dir).collect() == best_months
    assert set(drilldowns.peak_sales_months(spark, data_dir).collect()) == {
        *best_months,
        (50.0, 2020, 2),
    }


def test_top_months_sort_nulls_first_and_break_ties_by_month(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-09-01", "S", 5), ("2021-02-01", "S", 5), ("2020-12-01", "S", None)],
    )
    assert business.top_sales_months(spark, data_dir, limit=2).collect() == [
        (None, 12),
        (5.0, 2),
    ]


def test_sale_intervals_are_chronological_and_attributed_to_start_year(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-10-01", "S", 1), ("2020-02-01", "S", 1), ("2021-01-02", "S", 1)],
    )
    mean_days = (243 + 93) / 2
    assert business.avg_time_between_sales(spark, data_dir).collect() == [
        (2021, None),
        (2020, mean_days * 86_400),
    ]


def test_store_type_sales_filter_by_country_parameter(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path, [("2020-01-01", "S", 2)], [{"store_code": "S", "country_code": "US"}]
    )
    assert collect_sorted_rows(business.country_store_type_sales(spark, data_dir)) == []
    assert collect_sorted_rows(
        business.country_store_type_sales(spark, data_dir, country="US")
    ) == [(2.0, None, "US")]


def test_stores_with_equal_sales_per_employee_share_rank(spark, tmp_path):
    stores = [
        {"store_code": code, "staff_numbers": staff}
        for code, staff in zip("ABCD", "1310")
    ]
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-01-01", "A", 1), ("2020-01-01", "B", 3)],
        stores,
        price="£0.10",
    )
    ranks_df = store_productivity(spark, data_dir).select("store_code", "country_rank")
    assert collect_sorted_rows(ranks_df) == [("A", 1), ("B", 1), ("C", 3), ("D", None)]


def test_wide_export_is_partitioned_by_year(spark, awkward_dir, tmp_path):
    for _ in range(2):
        export_sales_wide(spark, awkward_dir, str(tmp_path))
    partitions = sorted(
        path.name for path in (tmp_path / "sales_wide").glob("sale_year=*")
    )
    assert partitions == [
        f"sale_year={year}" for year in (2019, 2021, 2022, "__HIVE_DEFAULT_PARTITION__")
    ]
    wide_df = spark.read.parquet(f"{tmp_path}/sales_wide")
    assert wide_df.count() == wide_df.select("row_index").distinct().count() == 1500
    assert "PartitionFilters: [isnotnull(sale_year" in get_query_plan(
        wide_df.filter("sale_year = 2021")
    )


def test_store_counts_are_deduplicated_and_ties_sort_nulls_last(spark, tmp_path):
    locations = [
        ("A", "GB", "York"),
        ("A", "US", "Reno"),
        ("B", "GB", "Bath"),
        ("C", None, "York"),
        ("D", "DE", None),
    ]
    stores = [
        dict(zip(("store_code", "country_code", "locality"), location))
        for location in locations
    ]
    data_dir = write_sales_tables(
        tmp_path,
        [],
        [*stores, {"store_code": "junk", "country_code": "DE", "lat": "NULL"}],
    )
    assert business.stores_by_country(spark, data_dir).collect() == [
        ("GB", 2),
        ("DE", 1),
        (None, 1),
    ]
    assert business.top_localities(spark, data_dir, limit=2).collect() == [
        ("York", 2),
        ("Bath", 1),
    ]


def test_channel_report_treats_null_store_type_as_offline_and_drops_unmatched_stores(
    spark, tmp_path
):
    sales = [
        ("2020-01-01", code, quantity)
        for code, quantity in [("W", 2), ("W", None), ("S", 5), ("X", 9)]
    ]
    data_dir = write_sales_tables(
        tmp_path,
        sales,
        [{"store_code": "W", "store_type": "Web Portal"}, {"store_code": "S"}],
    )
    assert business.sales_by_channel(spark, data_dir).collect() == [
        (2, 2, "Web"),
        (1, 5, "Offline"),
    ]


def test_top_year_months_allows_multiple_months_per_year(spark, tmp_path):
    daily_quantities = [
        ("2021-01-31", 2),
        ("2021-01-01", 2),
        ("2021-02-01", 3),
        ("2020-12-31", 3),
        ("2019-01-01", 1),
    ]
    data_dir = write_sales_tables(
        tmp_path,
        [(day, "S", quantity) for day, quantity in daily_quantities],
        price="£0.10",
    )
    assert business.top_year_months(spark, data_dir, 3).collect() == [
        (0.4, 2021, 1),
        (0.3, 2020, 12),
        (0.3, 2021, 2),
    ]


def test_trailing_sales_window_includes_27_preceding_days(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path,
        [("2020-01-01", "S", 1), ("2020-01-28", "S", 10), ("2020-01-29", "S", 100)],
    )
    trailing_df = (
        store_trailing_sales(spark, data_dir)
        .sort("sold_on")
        .select("trailing_sales", "trading_days")
    )
    assert trailing_df.collect() == [(1.0, 1), (11.0, 2), (110.0, 2)]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(spark, tmp_path):
    base_rows = [{"row_index": i, "product_code": code} for i, code in enumerate("xyz")]
    products = [
        row | {"product_price": "£0.10", "category": "diy"} for row in base_rows
    ]
    lines = [
        row | {"product_quantity": quantity}
        for row, quantity in zip(base_rows, (80, 15, 5))
    ]
    classes_df = product_abc_classes(
        spark, write_tables(tmp_path, product_details=products, legacy_orders=lines)
    )
    assert collect_sorted_rows(classes_df.select("product_code", "abc_class")) == [
        ("x", "A"),
        ("y", "B"),
        ("z", "C"),
    ]


def test_cube_distinguishes_null_country_from_subtotal(spark, tmp_path):
    stores = [{"store_code": "A", "country_code": "GB"}, {"store_code": "B"}]
    cube_df = sales_cube(
        spark,
        write_sales_tables(
            tmp_path, [("2020-01-01", "A", 1), ("2020-01-01", "B", 2)], stores
        ),
    )
    null_country_df = cube_df.filter("year IS NULL AND country_code IS NULL").select(
        "rolled_up", "total_sales"
    )
    assert collect_sorted_rows(null_country_df) == [
        (4, 2.0),
        (5, 2.0),
        (6, 3.0),
        (7, 3.0),
    ]


def feed(data_dir, offsets):
    """Write a feed of new order lines for one customer and product from (sale, arrival) offsets in seconds after noon."""
    line = {
        "kind": "new",
        "user_uuid": make_uuid(0),
        "product_code": "P",
        "product_quantity": 1,
    }
    timestamps = [
        dict(
            zip(
                ("sold_at", "received_at"),
                (NOON + timedelta(seconds=offset) for offset in pair),
            )
        )
        for pair in offsets
    ]
    return write_tables(
        data_dir,
        product_details=[
            {
                "row_index": 0,
                "product_code": "P",
                "product_price": "£1",
                "category": "diy",
            }
        ],
        order_feed=[
            line | time_fields | {"message_id": i}
            for i, time_fields in enumerate(timestamps)
        ],
    )


def test_session_gap_of_exactly_30_minutes_does_not_end_visit(spark, tmp_path):
    visits_df = stream_customer_visits(
        spark, feed(tmp_path, [(0, 0), (1800, 0), (3601, 0)])
    )
    assert [row.line_count for row in visits_df.sort("visit_start").collect()] == [2, 1]


def test_order_line_is_late_only_after_more_than_24_hours(spark, tmp_path):
    hourly_df = stream_hourly_sales(
        spark, feed(tmp_path, [(0, 86_400), (0, 86_401), (3599, 0)])
    )
    assert hourly_df.select("hour_start", "line_count", "late_count").collect() == [
        (NOON, 2, 1)
    ]
