"""Tests for recommendation scoring and ranking, checked against brute force on synthetic purchases."""

import random
from collections import Counter

import pytest

from tests.shuffles import measure_shuffle_bytes
from tillhouse.models import recommend
from tillhouse.operators.rows import create_literal_df


@pytest.mark.parametrize("longest", [10, 2_500])
def test_recommendations_match_brute_force_with_bounded_shuffle_size(
    as_at_scale, longest
):
    spark = as_at_scale
    rng = random.Random(0)
    products = range(1, 3_001)
    neighbour_scores = {
        product: {
            neighbour: rng.choice([7, 9]) for neighbour in rng.sample(products, 20)
        }
        for product in products[100:]
    }
    histories = [rng.sample(products, length) for length in [longest] + [10] * 3_000]
    purchases, popular, expected = [], [], []
    for customer, history in enumerate(histories):
        fallback_products = sorted(set(products[: len(history) + 3]) - set(history))[:3]
        scores = Counter(dict.fromkeys(fallback_products, 0))
        for product in history:
            scores.update(neighbour_scores.get(product, {}))
        top_products = sorted(
            scores.keys() - set(history),
            key=lambda product: (-scores[product], product),
        )[:3]
        purchases += [(customer, len(history), product) for product in history]
        popular += [(customer, len(history), product) for product in fallback_products]
        expected += [
            (customer, rank, product) for rank, product in enumerate(top_products, 1)
        ]

    schema = "customer long, owned long, place long"
    neighbour_rows = [
        (product, [*neighbour_scores[product].items()]) for product in neighbour_scores
    ]
    neighbours_df = create_literal_df(
        spark,
        neighbour_rows,
        "place long, neighbours array<struct<place:long,score:long>>",
    )
    purchases_df, popular = (
        create_literal_df(spark, rows, schema) for rows in (purchases, popular)
    )
    recommendations_df = recommend.recommend_from_neighbours(
        purchases_df, neighbours_df, popular, 3
    ).select("customer", "recommendation_rank", "place")
    actual, shuffle_bytes = measure_shuffle_bytes(spark, recommendations_df.collect)
    assert sorted(actual) == expected
    assert shuffle_bytes / (20 * len(purchases)) < 10, "bytes per offer"
