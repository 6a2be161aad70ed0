"""Stored tables end up the same however the deliveries are divided, ordered, repeated or interrupted."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import run_query, assert_matches_sql, sort_rows, collect_sorted_rows
from tests.jobs import check_jobs_concurrently, get_jobs_with_sql
from tests.made_up import write_table, write_tables
from tillhouse.plans.incremental import dimensions, orders
from tillhouse.sql import statement
from tillhouse.streaming.lines import stream_key_check, stream_load_orders
from tillhouse.streaming.products import stream_product_updates
from tillhouse.streaming.runner import Pace
from tillhouse.streaming.totals import stream_hourly_sales
from tillhouse.warehouse.store import Warehouse

MERGE_JOBS = [
    orders.merge_order_feed,
    orders.refresh_monthly_sales,
    dimensions.upsert_products,
    dimensions.upsert_cards,
]
STREAMING_JOBS = get_jobs_with_sql()["streaming"]
INCREMENTAL_SOURCES = ("order_feed", "bucket_objects", "card_documents")


class Stopped(Exception):
    pass


@pytest.fixture
def stop_next_commit(monkeypatch):
    """Arrange for the next commit to a warehouse to end its job, just before or just after taking effect."""
    real_commit = Warehouse.commit
    planned = {}
    lock = threading.Lock()

    def commit(warehouse, *snapshots):
        with lock:
            moment = planned.pop(warehouse.root, None)
        if moment != "before":
            real_commit(warehouse, *snapshots)
        if moment:
            raise Stopped

    monkeypatch.setattr(Warehouse, "commit", commit)
    return planned.__setitem__


def test_merges_in_any_order_with_repeats_and_a_stop(
    spark, awkward_tables, awkward_dir, tmp_path, stop_next_commit
):
    halves = []
    for half in (0, 1):
        delivered = {
            name: awkward_tables[name][half::2] for name in INCREMENTAL_SOURCES
        }
        halves.append(
            write_tables(tmp_path / f"half-{half}", **awkward_tables | delivered)
        )

    def check(job):
        output = f"{tmp_path}/{job.__name__}"
        job(spark, halves[1], output)
        stop_next_commit(output, "before")
        with pytest.raises(Stopped):
            job(spark, halves[0], output)
        assert_matches_sql(job(spark, halves[0], output), awkward_dir, statement(job))
        assert_matches_sql(job(spark, halves[1], output), awkward_dir, statement(job))

    check_jobs_concurrently(spark, MERGE_JOBS, check)


def test_dates_are_appended_once_and_stored_files_stay(spark, awkward_dir, tmp_path):
    job = dimensions.append_date_times
    output = str(tmp_path)
    job(spark, awkward_dir, output)
    assert_matches_sql(job(spark, awkward_dir, output), awkward_dir, statement(job))
    assert Warehouse(spark, output).superseded("current_date_times") == []


def test_later_runs_read_no_export_and_rewrite_no_file(
    spark, awkward_tables, awkward_dir, tmp_path
):
    export = write_tables(
        tmp_path / "export", **awkward_tables | dict.fromkeys(INCREMENTAL_SOURCES, [])
    )
    for name in INCREMENTAL_SOURCES:
        write_table(
            tmp_path / "deliveries" / f"{name}.parquet", name, awkward_tables[name]
        )

    def check(job):
        output = f"{tmp_path}/{job.__name__}"
        job(spark, export, output)
        assert_matches_sql(
            job(spark, f"{tmp_path}/deliveries", output), awkward_dir, statement(job)
        )
        assert Warehouse(spark, output).superseded() == []

    check_jobs_concurrently(spark, MERGE_JOBS, check)


def test_streams_in_small_batches_with_stops(
    spark, awkward_tables, awkward_dir, tmp_path, stop_next_commit
):
    side_tables = {
        stream_key_check: (
            "checked_orders",
            f"SELECT message_id FROM new_lines ANTI JOIN ({statement(stream_key_check)}) USING (message_id)",
        ),
        stream_hourly_sales: (
            "hourly_sales_late_lines",
            """SELECT message_id FROM new_lines JOIN products USING (product_code)
               WHERE received_at > sold_at + INTERVAL 1 DAY AND product_quantity * product_price IS NOT NULL""",
        ),
        stream_product_updates: (
            "live_products_rejected",
            "SELECT object_id FROM csv_rows WHERE len(cells) <> len(names)",
        ),
    }

    def check(job):
        folder = tmp_path / job.__name__
        data_dir = str(folder / "in")
        output = str(folder / "out")

        def deliver(third):
            for name in INCREMENTAL_SOURCES:
                write_table(
                    f"{data_dir}/{name}.parquet/part-{third}.parquet",
                    name,
                    awkward_tables[name][third::3],
                )

        write_tables(data_dir, **awkward_tables)
        deliver(0)
        job(spark, data_dir, output)
        for third, moment in ((2, "before"), (1, "after")):
            deliver(third)
            stop_next_commit(output, moment)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, data_dir, output, Pace(files_per_batch=1))
        assert_matches_sql(
            job(spark, data_dir, output, Pace(files_per_batch=1)),
            awkward_dir,
            statement(job),
        )

        if job in side_tables:
            name, query = side_tables[job]
            stored = Warehouse(spark, output).read(name).select(query.split()[1])
            assert collect_sorted_rows(stored) == sort_rows(
                run_query(awkward_dir, query)
            )

    check_jobs_concurrently(spark, STREAMING_JOBS, check)


def test_a_running_stream_takes_up_files_as_they_land(
    spark, awkward_tables, awkward_dir, tmp_path
):
    data_dir = write_tables(tmp_path / "in")
    output = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_load_orders, spark, data_dir, output, Pace(every="100 milliseconds")
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_table(
                tmp_path / "landing.parquet", "order_feed", awkward_tables["order_feed"]
            )
            (tmp_path / "landing.parquet").rename(
                f"{data_dir}/order_feed.parquet/part-1.parquet"
            )
            # The first wait can end on a look at the folder that began just before the file was there.
            for _ in range(2):
                query.processAllAvailable()
            query.stop()
    assert_matches_sql(running.result(), awkward_dir, statement(stream_load_orders))


def test_a_stream_without_files_has_an_empty_table(spark, tmp_path):
    for name in ("legacy_users", "card_details", "store_details", "product_details"):
        write_table(tmp_path / f"{name}.parquet", name, [])
    for name in INCREMENTAL_SOURCES:
        (tmp_path / f"{name}.parquet").mkdir()

    def check(job):
        assert job(spark, str(tmp_path)).isEmpty()

    check_jobs_concurrently(spark, STREAMING_JOBS, check)
