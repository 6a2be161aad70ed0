"""Tests for the models, evaluated on held-out data with independently computed metrics."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import run_query, assert_same_rows, sort_rows, collect_sorted_rows
from tests.jobs import check_jobs_concurrently
from tests.made_up import make_date_row, make_uuid, write_tables
from tillhouse.models.catalogue import (
    classify_product_category,
    estimate_product_prices,
    tokenize_product_name,
)
from tillhouse.models.customers import predict_repeat_purchase, segment_customers
from tillhouse.models.forecast import forecast_year, forecast_monthly_sales
from tillhouse.models.junk import detect_junk_rows
from tillhouse.models.recommend import compute_product_neighbours, recommend_products
from tillhouse.models.stored import load_model
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.operators.rows import create_literal_df
from tillhouse.warehouse.rules import CATEGORIES
from tillhouse.warehouse.store import Warehouse

MODELS = [
    classify_product_category,
    detect_junk_rows,
    estimate_product_prices,
    forecast_monthly_sales,
    predict_repeat_purchase,
    recommend_products,
    segment_customers,
]


def read_raw_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def quality(spark, warehouse_dir, model_name):
    return Warehouse(spark, str(warehouse_dir)).read(f"{model_name}_quality").first()


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir, tmp_path):
    sales_sql = """SELECT category, month(sold_at), year(sold_at), sum(amount)::DOUBLE
                FROM priced_lines JOIN sales USING (date_uuid) GROUP BY ALL"""
    sales = defaultdict(
        float, {row[:3]: row[3] for row in run_query(small_dir, sales_sql)}
    )
    rows = collect_sorted_rows(forecast_monthly_sales(spark, small_dir, str(tmp_path)))
    keys = [(category, month) for category in CATEGORIES for month in range(1, 13)]
    assert [row[:3] for row in rows] == sort_rows(
        (*key, sales[(*key, 2022)]) for key in keys
    )

    error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    baseline = sum(abs(sales[(*key, 2022)] - sales[(*key, 2021)]) for key in keys)
    assert error < baseline and tuple(
        quality(spark, tmp_path, "sales_forecast")
    ) == pytest.approx((error, baseline))


def test_forecast_is_robust_to_outlier_sale(spark, small_dir, tmp_path):
    lines = read_raw_rows(small_dir, "legacy_orders")
    outlier_lines = [
        line | {"row_index": -1 - line["row_index"], "date_uuid": make_uuid(0)}
        for line in lines[::2]
    ]
    data_dir = write_tables(
        tmp_path / "in",
        legacy_orders=lines + outlier_lines,
        product_details=read_raw_rows(small_dir, "product_details"),
        date_details=[
            *read_raw_rows(small_dir, "date_details"),
            make_date_row(0, "2019-03-01"),
        ],
    )
    forecast_monthly_sales(spark, data_dir, str(tmp_path))
    metrics = quality(spark, tmp_path, "sales_forecast")
    assert metrics.absolute_error < 0.8 * metrics.baseline_error


def test_repeat_purchase_model_meets_auc_threshold(spark, small_dir, tmp_path):
    scored_df = predict_repeat_purchase(spark, small_dir, str(tmp_path))
    expected_sql = """SELECT user_uuid, count(DISTINCT date_uuid) FILTER (year(sold_at) < 2022) AS earlier,
                   bool_or(year(sold_at) = 2022)
               FROM lines JOIN sales USING (date_uuid) WHERE user_uuid IS NOT NULL GROUP BY ALL HAVING earlier > 0"""
    assert collect_sorted_rows(scored_df.drop("probability")) == sort_rows(
        run_query(small_dir, expected_sql)
    )

    pdf = scored_df.toPandas()
    n_pos = pdf.bought_again.sum()
    n_neg = (~pdf.bought_again).sum()
    auc = (pdf.probability.rank()[pdf.bought_again].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.8 and quality(
        spark, tmp_path, "repeat_purchase"
    ).auc == pytest.approx(auc, abs=0.01)


def test_repeat_purchase_model_is_robust_to_outlier_sale(spark, small_dir, tmp_path):
    lines = read_raw_rows(small_dir, "legacy_orders")
    lines[::3] = [line | {"date_uuid": make_uuid(0)} for line in lines[::3]]
    dates = [*read_raw_rows(small_dir, "date_details"), make_date_row(0, "2021-06-01")]
    data_dir = write_tables(tmp_path / "in", legacy_orders=lines, date_details=dates)
    predict_repeat_purchase(spark, data_dir, str(tmp_path))
    assert quality(spark, tmp_path, "repeat_purchase").auc >= 0.8


def test_forecast_trend_includes_thirteen_years_of_history(spark):
    def forecast_total(oldest_sales):
        rows = [
            ("diy", year, 1, 10, oldest_sales if year == 2009 else 100.0)
            for year in range(2009, 2022)
        ]
        history_df = create_literal_df(
            spark,
            rows,
            "category string, year int, month int, lines bigint, sales double",
        )
        return sum(
            row.forecast_sales for row in forecast_year(history_df, 2022).collect()
        )

    assert (
        forecast_total(oldest_sales=50.0)
        > forecast_total(oldest_sales=100.0)
        == pytest.approx(100)
    )


def test_neighbours_link_all_consecutive_purchases_in_long_history(spark):
    history_df = spark.range(1, 41).selectExpr("0 AS customer", "id AS place")
    popularity_df = history_df.selectExpr("place", "1 AS buyers")
    rows = compute_product_neighbours(
        OrderedSpans.by_ranges(history_df, ["place"], ["customer"]),
        popularity_df,
        confidence=0.01,
    ).collect()
    edges = {
        (row.place, neighbour.place) for row in rows for neighbour in row.neighbours
    }
    assert edges == {
        edge
        for product in range(1, 40)
        for edge in [(product, product + 1), (product + 1, product)]
    }


def test_classifier_keeps_rare_tokens_in_large_vocabulary(spark, tmp_path):
    common_tokens = " ".join(f"w{i}" for i in range(70_000))
    examples = [
        (common_tokens, "diy"),
        (common_tokens, "diy"),
        ("rare", "pets"),
        ("rare", None),
    ]
    products = [
        {
            "row_index": i,
            "product_name": name,
            "category": category,
            "date_added": "2001-01-01",
        }
        for i, (name, category) in enumerate(examples)
    ]
    predictions_df = classify_product_category(
        spark, write_tables(tmp_path, product_details=products)
    )
    assert predictions_df.where("row_index = 3").first().predicted_category == "pets"


def test_segments_are_compact(spark, small_dir, tmp_path):
    segments_df = segment_customers(spark, small_dir, str(tmp_path))
    expected_sql = """SELECT user_uuid, DATE '2023-01-01' - max(sold_at)::DATE, count(DISTINCT date_uuid), sum(amount)::DOUBLE
               FROM priced_lines JOIN sales USING (date_uuid) WHERE user_uuid IS NOT NULL GROUP BY ALL"""
    assert collect_sorted_rows(segments_df.drop("segment")) == sort_rows(
        run_query(small_dir, expected_sql)
    )

    pdf = segments_df.toPandas()
    log_features = np.log1p(
        pdf[["recency_days", "sale_count", "total_sales"]].clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled.groupby(pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assigned_distances = distances.to_numpy()[pdf.index, pdf.segment]
    assert (
        list(distances) == [0, 1, 2, 3, 4]
        and assigned_distances.sum() <= 0.35 * (scaled**2).to_numpy().sum()
    )
    assert (distances.idxmin(axis=1) == pdf.segment).mean() >= 0.9
    assert Warehouse(spark, str(tmp_path)).read("segment_centres").count() == 5


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_recommends_full_list_of_unpurchased_products_per_customer(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    purchases = defaultdict(lambda: defaultdict(set))
    purchases_sql = """SELECT year(sold_at) >= 2022, user_uuid, product_code
                   FROM product_lines JOIN sales USING (date_uuid) WHERE user_uuid IS NOT NULL"""
    for is_held_out, user, product in run_query(data_dir, purchases_sql):
        purchases[is_held_out][user].add(product)
    buyer_counts = Counter(
        product for products in purchases[False].values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for user, rank, product in recommend_products(
        spark, data_dir, str(tmp_path)
    ).collect():
        recommendations[user][rank] = product
    assert set(recommendations) <= set(purchases[False])
    hits = baseline_hits = 0
    for user, purchased in purchases[False].items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        recommended = set(recommendations[user].values())
        assert sorted(recommendations[user]) == list(range(1, len(recommended) + 1))
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:10]
        )
        hits += len(recommended & purchases[True][user])
        baseline_hits += len(set(candidates[:10]) & purchases[True][user])
    assert tuple(quality(spark, tmp_path, "recommendations")) == (hits, baseline_hits)
    assert (
        hits > baseline_hits or tables == "awkward_dir"
    ), "only the given customers have tastes to learn"


def test_category_classifier_is_accurate_and_reloadable(spark, medium_dir, tmp_path):
    predictions_df = classify_product_category(spark, medium_dir, str(tmp_path))
    expected_sql = """SELECT row_index, cleaned.category, coalesce(cleaned.date_added < DATE '2010-01-01', false)
               FROM product_details raw LEFT JOIN product_rows cleaned USING (row_index)
               WHERE raw.product_name IS NOT NULL"""
    assert collect_sorted_rows(predictions_df.drop("predicted_category")) == sort_rows(
        run_query(medium_dir, expected_sql)
    )

    held_out = [
        row for row in predictions_df.collect() if row.category and not row.trained_on
    ]
    accuracy = np.mean([row.category == row.predicted_category for row in held_out])
    assert accuracy >= 0.75 and quality(
        spark, tmp_path, "product_category"
    ).accuracy == pytest.approx(accuracy)

    unseen_df = create_literal_df(
        spark, [("Unheard-of LEASH",)], "product_name string"
    ).withColumn("words", tokenize_product_name())
    model = load_model(Warehouse(spark, str(tmp_path)), "product_category")
    assert model.transform(unseen_df).first().predicted_category == "pets"


def test_price_estimates_beat_category_mean_baseline(spark, small_dir, tmp_path):
    estimates_df = estimate_product_prices(spark, small_dir, str(tmp_path))
    expected_sql = """SELECT row_index, product_price, coalesce(product_price > 0 AND date_added < DATE '2010-01-01', false)
               FROM product_rows"""
    assert collect_sorted_rows(estimates_df.drop("estimated_price")) == sort_rows(
        run_query(small_dir, expected_sql)
    )

    pdf = estimates_df.where("product_price > 0").toPandas()
    pdf["category"] = pdf.row_index.map(
        dict(run_query(small_dir, "SELECT row_index, category FROM product_rows"))
    )
    pdf["log_price"] = np.log(pdf.product_price.astype(float))
    category_means = pdf[pdf.trained_on].groupby("category").log_price.mean()
    held_out = pdf[~pdf.trained_on]
    error = (held_out.log_price - np.log(held_out.estimated_price)).abs().mean()
    assert (
        error
        <= 0.8
        * (held_out.log_price - held_out.category.map(category_means)).abs().mean()
    )
    assert quality(spark, tmp_path, "product_price").log_error == pytest.approx(error)


def test_junk_detection_flags_unknown_pattern_without_false_positives(
    spark, small_dir, tmp_path
):
    users = read_raw_rows(small_dir, "legacy_users")
    # A synthetic corruption pattern that none of the cleaning rules cover.
    corrupt_row = dict.fromkeys(users[0], "#REF!") | {"row_index": -1}
    flagged_df = detect_junk_rows(
        spark, write_tables(tmp_path, legacy_users=[*users, corrupt_row])
    )
    known_junk = run_query(
        small_dir,
        "SELECT row_index, true FROM legacy_users ANTI JOIN real_users USING (row_index)",
    )
    assert collect_sorted_rows(
        flagged_df.select("source_row", "listed_as_junk")
    ) == sort_rows([(-1, False), *known_junk])


def test_junk_detection_agrees_with_cleaning_rules_for_every_source(
    spark, medium_dir, tmp_path
):
    detect_junk_rows(spark, medium_dir, str(tmp_path))
    source_metrics = Warehouse(spark, str(tmp_path)).read("odd_rows_quality").collect()
    assert (
        len(source_metrics) == 5
        and [row for row in source_metrics if min(row.precision, row.recall) < 0.9]
        == []
    )


def test_no_data_leakage_from_held_out_year(spark, small_dir, tmp_path):
    train_dir = write_tables(
        tmp_path,
        legacy_orders=read_raw_rows(small_dir, "legacy_orders"),
        product_details=read_raw_rows(small_dir, "product_details"),
        date_details=[
            row
            for row in read_raw_rows(small_dir, "date_details")
            if "2022" not in (row["sale_year"] or "")
        ],
    )

    def check(job):
        full_df, train_only_df = (
            job(spark, data_dir).drop("actual_sales", "bought_again")
            for data_dir in (small_dir, train_dir)
        )
        assert_same_rows(
            collect_sorted_rows(full_df), collect_sorted_rows(train_only_df)
        )

    check_jobs_concurrently(
        spark,
        [forecast_monthly_sales, predict_repeat_purchase, recommend_products],
        check,
    )


def test_edge_case_rows_produce_finite_predictions(spark, awkward_dir):
    def check(job):
        df = job(spark, awkward_dir)
        predictions = [row[-1] for row in df.collect()]
        assert predictions and all(
            isinstance(value, str) or (math.isfinite(value) and value >= 0)
            for value in predictions
        )

    check_jobs_concurrently(spark, MODELS, check)


def test_empty_tables_produce_no_rows(spark, empty_dir):
    def check(job):
        assert job(spark, empty_dir).collect() == []

    check_jobs_concurrently(spark, MODELS, check)


def test_empty_training_set_predicts_categories_but_not_prices(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        product_details=[{"row_index": 0, "product_name": "Toys", "category": "diy"}],
    )
    assert collect_sorted_rows(classify_product_category(spark, data_dir)) == [
        (0, "diy", False, "toys-and-games")
    ]
    assert collect_sorted_rows(estimate_product_prices(spark, data_dir)) == [
        (0, None, False, None)
    ]
