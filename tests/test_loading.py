"""What loads and ingestion store and refuse. Their rows are compared with SQL elsewhere; these are made up."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import run_query, sort_rows, collect_sorted_rows
from tests.jobs import check_jobs_concurrently
from tests.made_up import write_tables
from tillhouse.errors import SourceError, UnreadableValueError
from tillhouse.plans.loading import ingest, loads
from tillhouse.plans.quality.sources import quarantine_junk_rows
from tillhouse.warehouse import tables
from tillhouse.warehouse.store import Warehouse

TABLES_BY_LOAD_JOB = {
    loads.load_users: tables.USERS,
    loads.load_cards: tables.CARDS,
    loads.load_stores: tables.STORES,
    loads.load_products: tables.PRODUCTS,
    loads.load_orders: tables.ORDERS,
    loads.load_date_times: tables.DATES,
}


def test_a_rerun_leaves_the_same_table_with_unknown_columns_and_no_row_index(
    spark, tiny_dir, tmp_path
):
    def check(load):
        table = TABLES_BY_LOAD_JOB[load]
        output = f"{tmp_path}/{load.__name__}"
        raw = pq.read_table(f"{tiny_dir}/{table.source}.parquet")
        pq.write_table(
            raw.append_column("loyalty.tier", pa.repeat(3, len(raw))),
            tmp_path / f"{table.source}.parquet",
        )
        first = load(spark, str(tmp_path), output).drop("row_index")
        load(spark, str(tmp_path), output)
        stored = Warehouse(spark, output).read(table.name)
        assert "loyalty.tier" in stored.columns and stored.dtypes == first.dtypes
        assert collect_sorted_rows(stored) == collect_sorted_rows(first)

    check_jobs_concurrently(spark, TABLES_BY_LOAD_JOB, check)


def test_a_strict_load_stops_on_unreadable_values_but_not_on_junk_or_phones(
    spark, tmp_path
):
    good = {"row_index": 0, "join_date": "2020-01-02", "phone_number": "none"}
    junk = {"row_index": 1, "join_date": "NULL", "country_code": "NULL"}
    bad = {"row_index": 2, "join_date": "2020-02-30"}
    output = f"{tmp_path}/out"
    loads.load_users(
        spark,
        write_tables(tmp_path / "a", legacy_users=[good, junk]),
        output,
        strict=True,
    )
    with pytest.raises(UnreadableValueError, match="join_date"):
        loads.load_users(
            spark,
            write_tables(tmp_path / "b", legacy_users=[good, junk, bad]),
            output,
            strict=True,
        )

    warehouse = Warehouse(spark, output)
    assert warehouse.read("dim_users").count() == 1
    assert collect_sorted_rows(warehouse.read("dim_users_unreadable")) == [
        ("join_date", "2020-02-30", 1)
    ]


@pytest.mark.parametrize(
    ("job", "content_type"),
    [
        (ingest.ingest_product_csv, "text/csv"),
        (ingest.ingest_date_json, "application/json"),
    ],
)
def test_loose_files_give_what_landed_objects_give(
    spark, awkward_tables, awkward_dir, tmp_path, job, content_type
):
    for item in awkward_tables["bucket_objects"]:
        if item["content_type"] == content_type:
            (tmp_path / f"{item['object_id']}.dat").write_bytes(
                (item["body"] or "").encode()
            )
    from_files = job(spark, str(tmp_path), loose_files=True)
    assert collect_sorted_rows(from_files.drop("object_id")) == collect_sorted_rows(
        job(spark, awkward_dir).drop("object_id")
    )


@pytest.mark.parametrize(
    ("job", "report", "query"),
    [
        (
            ingest.ingest_product_csv,
            "rejected_product_records",
            "SELECT object_id FROM csv_rows WHERE len(cells) <> len(names)",
        ),
        (
            ingest.ingest_date_json,
            "invalid_date_files",
            "SELECT object_id FROM json_files WHERE document IS NULL",
        ),
        (
            ingest.ingest_store_api,
            "unanswered_requests",
            "SELECT crawl_id, request_path FROM responses GROUP BY ALL HAVING count(record) = 0",
        ),
        (
            ingest.route_bucket_objects,
            "unsupported_objects",
            "SELECT object_id FROM bucket_objects WHERE coalesce(content_type, 'TEXT/CSV') = 'TEXT/CSV'",
        ),
        (
            quarantine_junk_rows,
            "date_details_junk",
            "FROM date_details EXCEPT ALL FROM real_dates",
        ),
    ],
)
def test_what_is_left_out_is_reported_once(
    spark, awkward_dir, tmp_path, job, report, query
):
    first = collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))
    assert collect_sorted_rows(job(spark, awkward_dir, str(tmp_path))) == first
    expected = run_query(awkward_dir, query)
    reported = Warehouse(spark, str(tmp_path)).read(report)
    assert collect_sorted_rows(
        reported.select(reported.columns[: len(expected[0])])
    ) == sort_rows(expected)


def test_strict_routing_stops_before_landing_anything(spark, awkward_dir, tmp_path):
    with pytest.raises(SourceError, match="TEXT/CSV"):
        ingest.route_bucket_objects(spark, awkward_dir, str(tmp_path), strict=True)
    assert Warehouse(spark, str(tmp_path)).tables() == ["unsupported_objects"]
