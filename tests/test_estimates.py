"""Test that approximations and samples match exact results within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from tests.compare import run_query, sort_rows, collect_sorted_rows
from tests.jobs import check_jobs_concurrently
from tillhouse.plans.estimates import sketches
from tillhouse.plans.estimates.sample import sample_star
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import DIMENSIONS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_tolerance(spark, data_dir):
    query = """SELECT store_code, year(sold_at) AS year, count(*), count(DISTINCT user_uuid)
               FROM lines JOIN sales USING (date_uuid) WHERE store_code IS NOT NULL AND user_uuid IS NOT NULL
               GROUP BY store_code, ROLLUP (year)"""
    expected = sort_rows(run_query(data_dir, query))
    estimated = collect_sorted_rows(sketches.approx_customers_by_store(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(estimated, expected)
    )


def test_approx_sale_value_quantiles_within_tolerance(spark, data_dir):
    query = """SELECT store_type, list(value ORDER BY value)
               FROM (SELECT store_type, store_code, date_uuid, sum(amount)::DOUBLE AS value
                     FROM priced_lines JOIN stores USING (store_code) WHERE date_uuid IS NOT NULL GROUP BY ALL)
               GROUP BY ALL"""
    expected = dict(run_query(data_dir, query))
    estimated = sketches.approx_sale_value_quantiles(spark, data_dir).collect()
    assert {row.store_type: row.sale_count for row in estimated} == {
        store_type: len(sale_values) for store_type, sale_values in expected.items()
    }
    for row in estimated:
        values = expected[row.store_type]
        for name, quantile in sketches.QUANTILES.items():
            low, high = (
                values[math.ceil((quantile + rank_error) * len(values)) - 1]
                for rank_error in (-0.002, 0.002)
            )
            assert low <= row[name] <= high


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    query = "SELECT column_name, key_value, count(*) FROM line_keys WHERE column_name <> 'date_uuid' GROUP BY ALL"
    exact_counts = {
        (column, value): count
        for column, value, count in run_query(data_dir, query)
        if value is not None
    }
    ((line_count,),) = run_query(data_dir, "SELECT count(*) FROM lines")
    estimated_counts = {
        row[:2]: row.line_estimate
        for row in sketches.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * line_count
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.005 * line_count
            and abs(estimate - exact_counts[key]) <= 0.001 * line_count
        )


def test_approx_orphan_lines_match_exact_result(spark, data_dir):
    expected = run_query(
        data_dir,
        "SELECT row_index, key_value FROM orphan_keys WHERE column_name = 'date_uuid'",
    )
    assert collect_sorted_rows(
        sketches.approx_orphan_lines(spark, data_dir)
    ) == sort_rows(expected)


def test_sample_keeps_all_lines_per_customer_and_only_referenced_dimension_rows(
    spark, data_dir, tmp_path
):
    sampled_rows = collect_sorted_rows(sample_star(spark, data_dir, str(tmp_path)))
    sampled_users = {user for _, user, _ in sampled_rows}
    matched_keys_query = (
        "FROM line_keys SEMI JOIN dimension_keys USING (column_name, key_value)"
    )
    keys_by_line = defaultdict(set)
    for row_index, *key in run_query(data_dir, matched_keys_query):
        keys_by_line[row_index].add(tuple(key))
    lines = run_query(
        data_dir, "SELECT row_index, user_uuid FROM lines WHERE user_uuid IS NOT NULL"
    )
    assert sampled_rows == sort_rows(
        (line, user, len(keys_by_line[line]))
        for line, user in lines
        if user in sampled_users
    )

    customer_count = len({user for _, user in lines})
    assert abs(len(sampled_users) - customer_count / 10) <= 1 + 1.5 * math.sqrt(
        customer_count
    )

    referenced_keys = set().union(*(keys_by_line[line] for line, _, _ in sampled_rows))
    warehouse = Warehouse(spark, str(tmp_path))
    dimension_samples = {
        table.key: warehouse.read(f"sample_{table.name}").collect()
        for table in DIMENSIONS
    }
    stored_keys = [
        (key, row[key]) for key, rows in dimension_samples.items() for row in rows
    ]
    all_keys = run_query(data_dir, "SELECT column_name, key_value FROM dimension_keys")
    assert sorted(stored_keys) == sorted(
        key for key in all_keys if key in referenced_keys
    )


def test_sample_is_deterministic_per_seed(spark, awkward_dir):
    def collect_sample(seed):
        return collect_sorted_rows(
            sample_star(spark, awkward_dir, share=0.5, seed=seed)
        )

    assert collect_sample(1) == collect_sample(1) != collect_sample(2)


def test_empty_input_returns_no_estimates(spark, empty_dir):
    def check_job(job):
        assert job(spark, empty_dir).collect() == []

    jobs = [
        getattr(sketches, name) for name in dir(sketches) if name.startswith("approx_")
    ]
    check_jobs_concurrently(spark, [*jobs, sample_star], check_job)
