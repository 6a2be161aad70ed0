"""Tests for the physical query plans, which determine how the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_query_plan
from tillhouse.plans.analysis.products import top_products_per_country
from tillhouse.plans.analysis.sales import export_sales_wide
from tillhouse.plans.reports import business
from tillhouse.plans.steps import rows


def test_report_prunes_columns_and_pushes_down_filters(as_at_scale, small_dir):
    plan = get_query_plan(business.top_sales_months(as_at_scale, small_dir))
    assert (
        "ReadSchema: struct<date_uuid:string,product_code:string,product_quantity:bigint>"
        in plan
    )
    assert (
        "ReadSchema: struct<row_index:bigint,product_price:string,category:string,product_code:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*In\(category", plan) and re.search(
        r"PushedFilters: .*In\(time_period", plan
    )


@pytest.mark.parametrize(
    "job", [business.sales_share_by_store_type, business.best_month_per_year]
)
def test_share_and_max_reports_scan_fact_table_once(as_at_scale, small_dir, job):
    assert (
        get_query_plan(job(as_at_scale, small_dir)).count("legacy_orders.parquet") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        rows.cleaned_orders,
        rows.cleaned_users,
        rows.cleaned_products,
        rows.cleaned_stores,
    ],
)
def test_cleaning_runs_in_single_codegen_stage(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert "Exchange" not in plan and set(re.findall(r"codegen id : (\d+)", plan)) == {
        "1"
    }
    assert not re.search(r"(?m)^[ +-]*Project", plan)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the query plan of every subsequent Parquet write and collect."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_query_plan(writer._df))
        or original_write(writer, path),
    )
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    return plans


@pytest.mark.parametrize(("job", "scans"), [(export_sales_wide, 2)])
def test_raw_fact_table_scan_count(as_at_scale, tiny_dir, plans_run, job, scans):
    job(as_at_scale, tiny_dir).collect()
    plans = "".join(plans_run)
    assert plans.count("legacy_orders.parquet") == scans
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*valid_card_number.*product_quantity", plans
            )
        )
        <= 1
    )


def test_top_n_applies_partial_limit_before_shuffle(as_at_scale, small_dir):
    assert "row_number(), 5, Partial" in get_query_plan(
        top_products_per_country(as_at_scale, small_dir)
    )
