"""Tests for the generic operators, checked against plain Spark or brute force on skewed data."""

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import sort_rows, get_query_plan, collect_sorted_rows
from tillhouse.errors import ValueTooLongError
from tillhouse.operators import schema
from tillhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import find_hot_keys, skew_join, prefilter_by_keys
from tillhouse.operators.keys import (
    find_primary_key_violations,
    summarize_key_integrity,
    find_orphan_keys,
)
from tillhouse.operators.ordering import (
    OrderedSpans,
    as_of_join,
    collapse_runs,
    with_quantile_scores,
)
from tillhouse.operators.rows import (
    AllowList,
    DenyList,
    insert_column,
    create_literal_df,
    union_all,
    update_where,
)
from tillhouse.operators.winners import first_per_key, last_per_key
from tillhouse.session import materialize
from tillhouse.session import materialize


def create_key_df(spark, *values, kind="string"):
    return create_literal_df(spark, [(value,) for value in values], f"key {kind}")


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows where a third share one hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(60_000, numPartitions=16).withColumn("key", key)


def test_deny_list_keeps_nulls_and_allow_list_drops_them(spark):
    df = create_key_df(spark, None, "NULL", "A1B2C3D4E5", "GB")
    assert collect_sorted_rows(
        df.filter(DenyList("key", ("NULL",), "[A-Z0-9]{10}").keeps())
    ) == [("GB",), (None,)]
    assert collect_sorted_rows(
        df.filter(~AllowList("key", ("GB", "NULL")).keeps())
    ) == [("A1B2C3D4E5",), (None,)]


def test_insert_update_and_union_resolve_columns_by_name(spark):
    df = create_literal_df(spark, [(1, "x"), (2, "y")], "a int, `b.c` string")
    inserted_df = insert_column(df, "twice", 2 * F.col("a"), after="a")
    assert collect_sorted_rows(
        update_where(inserted_df, "twice", F.col("a") > 1, F.lit(0))
    ) == [(1, 2, "x"), (2, 0, "y")]
    assert collect_sorted_rows(
        union_all([df.select("a"), create_key_df(spark, "k")])
    ) == [(1, None), (2, None), (None, "k")]
    with pytest.raises(ValueError, match="exists"):
        insert_column(df, "a", F.lit(1), after="a")


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    rows = [("a", 2, "late"), ("a", 1, None), ("b", None, "x"), ("b", 0, "y")]
    df = create_literal_df(spark, rows, "k string, n int, v string")
    assert collect_sorted_rows(first_per_key(df, ["k"], ["n"])) == [
        ("a", 1, None),
        ("b", None, "x"),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["n"])) == [
        ("a", 2, "late"),
        ("b", 0, "y"),
    ]


def test_finds_hot_keys(skewed):
    assert find_hot_keys(skewed, ["key"], share=0.1)["key"] == pytest.approx(
        {7: 1 / 3, None: 1 / 6}, abs=0.05
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(as_at_scale, skewed, how):
    lookup_df = as_at_scale.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert Counter(skew_join(skewed, lookup_df, "key", how).collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("spread_by", ["id", None])
def test_skew_join_spreads_hot_key_across_partitions(as_at_scale, skewed, spread_by):
    lookup_df = as_at_scale.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = skew_join(skewed, lookup_df, "key", "left", spread_by=spread_by).select(
        F.spark_partition_id(), "value"
    )
    assert max(Counter(row[0] for row in joined_df.collect()).values()) < 60_000 / 4


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_avoids_shuffling_large_lookup_for_small_input(spark, how):
    lookup_df = spark.range(3_000_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = skew_join(
        create_key_df(spark, 1, 1, -1, None, kind="bigint"), lookup_df, "key", how
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
    assert (
        collect_sorted_rows(joined_df)
        == {
            "left": [(-1, None), (1, 2), (1, 2), (None, None)],
            "left_anti": [(-1,), (None,)],
        }[how]
    )


def test_prefilter_deduplicates_keys_before_broadcast(spark):
    keys_df = materialize(
        spark.range(3_000_000, numPartitions=1).select(
            F.lit(7).cast("bigint").alias("key")
        )
    )
    filtered_df = prefilter_by_keys(spark.range(3_000_000).toDF("key"), keys_df, "key")
    assert re.search(
        r"BroadcastExchange \(\d+\)\s+\+- HashAggregate", get_query_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df) == [(7,)]


def test_ordered_spans_match_single_window_per_key(as_at_scale):
    rng = random.Random(0)
    rows = sorted(
        (rng.choice("aab"), rng.choice([5, 5, 1, 9]), n, rng.choice([None, n]))
        for n in range(400)
    )
    df = create_literal_df(
        as_at_scale, rng.sample(rows, len(rows)), "k string, t int, n int, v int"
    )
    spans = OrderedSpans.by_ranges(df, ["t", "n"], within=["k"])
    assert (
        max(row["count"] for row in spans.spanned.groupBy("_span").count().collect())
        < 80
    )

    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        lead_values = [(row[3],) for row in group[1:]] + [None]
        forward_filled = accumulate(
            (row[3] for row in group), lambda acc, x: acc if x is None else x
        )
        running_totals = accumulate(row[1] for row in group)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(
                group, lead_values, running_totals, forward_filled
            )
        ]
    result = (
        spans.with_next("next", ["v"])
        .with_running_sums(total=F.col("t"))
        .with_latest("latest", F.col("v"))
    )
    assert sorted(result.rows.collect(), key=lambda row: row[:3]) == expected


def test_as_of_join_includes_change_with_equal_timestamp(as_at_scale):
    rng = random.Random(1)
    events = [
        (n, rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(20)]))
        for n in range(300)
    ]
    changes = [
        (key, time, f"{key}{time}")
        for key in ("a", "b", None)
        for time in (None, 3, 4, 15)
    ]

    def get_change_as_of(key, time):
        candidates = [
            change[1:]
            for change in changes
            if key and change[0] == key and 0 < (change[1] or 0) <= (time or 0)
        ]
        return max(candidates, default=None)

    joined_df = as_of_join(
        create_literal_df(as_at_scale, events, "n int, k string, t int"),
        create_literal_df(as_at_scale, changes, "k string, t int, v string"),
        key="k",
        time="t",
        event_id="n",
        name="change",
    )
    assert sorted(joined_df.collect()) == [
        (*event, get_change_as_of(*event[1:])) for event in events
    ]


def test_collapse_runs_starts_new_version_when_state_recurs(as_at_scale):
    rows = [
        ("k", time, state)
        for time, state in zip([None, 1, 2, 3, 4, 5], ["a", "a", None, None, "a", "b"])
    ]
    df = create_literal_df(as_at_scale, rows, "k string, t int, s string")
    runs_df = collapse_runs(df, key="k", order=["t"], state=["s"]).drop("k")
    assert collect_sorted_rows(runs_df) == [
        (1, "a", None, 2, 2),
        (2, None, 2, 4, 2),
        (3, "a", 4, 5, 1),
        (4, "b", 5, None, 1),
    ]


def test_tied_values_get_same_quantile_score(as_at_scale):
    values = [1] * 45 + list(range(2, 50)) + [99] * 7
    scored_df = with_quantile_scores(
        create_key_df(as_at_scale, *values, kind="int"), 5, score=F.col("key")
    )
    assert sorted(scored_df.collect()) == [
        (value, 1 + 5 * values.index(value) // 100) for value in values
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1500)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2001, 2001)]
    labels_df = connected_components(
        create_literal_df(spark, chain + star + cycle, "a int, b int")
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(labels_df.collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(601)),
        list(range(1000, 1500)),
        [2000, 2001, 2002],
    ]


def generate_baskets(spark):
    rng = random.Random(2)
    sizes = [rng.choice([1, 2, 3, 6]) for _ in range(60)] + [9, 12, 14, 14]
    baskets = [sorted(rng.sample("abcdefghijklmn", size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return baskets, materialize(
        create_literal_df(spark, rows, "basket int, item string")
    )


@pytest.mark.parametrize("least", [1, 3, 7])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, least):
    baskets, basket_items_df = generate_baskets(spark)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= least
    ]
    assert collect_sorted_rows(
        find_frequent_pairs(basket_items_df, least, block_size=4)
    ) == sort_rows(expected)


def test_frequent_pairs_avoids_pair_explosion_for_one_huge_basket(spark):
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    singleton_dfs = [
        items_df.withColumn("basket", 2 * F.col("item") + offset) for offset in (0, 1)
    ]
    small_baskets_df = create_literal_df(
        spark,
        [(item, basket) for item in (5, 6) for basket in (-2, -3)],
        "item long, basket long",
    )
    basket_items_df = materialize(
        union_all(
            [items_df.withColumn("basket", F.lit(-1)), small_baskets_df, *singleton_dfs]
        )
    )
    assert collect_sorted_rows(find_frequent_pairs(basket_items_df, 3)) == [
        (5, 6, 3, 5, 5)
    ]


def test_frequent_pairs_avoids_pair_explosion_for_many_large_baskets(spark):
    items_df = spark.range(1_500).select(F.col("id").alias("item"))
    large_baskets_df = items_df.withColumn(
        "basket", F.explode(F.sequence(F.lit(-400), F.lit(-101)))
    )
    singleton_dfs = [
        items_df.withColumn("basket", 2 * F.col("item") + offset) for offset in (0, 1)
    ]
    small_baskets_df = create_literal_df(
        spark,
        [(item, basket) for item in (5, 6) for basket in (-2, -3)],
        "item long, basket long",
    )
    basket_items_df = materialize(
        union_all([large_baskets_df, small_baskets_df, *singleton_dfs])
    )
    assert collect_sorted_rows(find_frequent_pairs(basket_items_df, 302)) == [
        (5, 6, 302, 304, 304)
    ]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets, basket_items_df = generate_baskets(spark)
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 15)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert (
        sorted(find_frequent_itemsets(basket_items_df, 5, block_size=4).collect())
        == expected
    )


def test_primary_and_foreign_key_checks(spark):
    parent_df = create_key_df(spark, "a", "a", "b", None)
    child_df = create_key_df(spark, "a", "z", "z", None)
    assert collect_sorted_rows(find_primary_key_violations(parent_df, "key")) == [
        ("a", 2),
        (None, 1),
    ]
    assert collect_sorted_rows(find_orphan_keys(child_df, parent_df, "key")) == [
        ("z", 2)
    ]
    assert collect_sorted_rows(
        summarize_key_integrity(child_df, {"key": parent_df})
    ) == [("key", 4, 3, 4, 2)]


@pytest.mark.parametrize("type_name", ["INTEGER", "varchar", "VARCHAR(0)", "TEXT(3)"])
def test_cast_rejects_unknown_type_names(spark, type_name):
    with pytest.raises(ValueError, match="unknown type"):
        schema.cast_columns(create_key_df(spark, "1"), {"key": type_name})


def test_cast_rounds_fractions_to_nearest_integer(spark):
    assert collect_sorted_rows(
        schema.cast_columns(
            create_key_df(spark, 2.5, 2.7, kind="double"), {"key": "SMALLINT"}
        )
    ) == [(2,), (3,)]
    decimal_df = create_key_df(spark, Decimal("2.5"), kind="decimal(2,1)")
    assert collect_sorted_rows(schema.cast_columns(decimal_df, {"key": "BIGINT"})) == [
        (3,)
    ]


@pytest.mark.parametrize(
    ("value", "type_name"), [("40000", "SMALLINT"), ("abc", "UUID"), ("soon", "DATE")]
)
def test_cast_raises_on_invalid_value(spark, value, type_name):
    with pytest.raises(PySparkException, match="unreadable value in key"):
        schema.cast_columns(create_key_df(spark, value), {"key": type_name}).collect()


def test_varchar_widths_count_code_points_and_never_truncate(spark):
    rows = [("😀😀 ", "abcd", None), (None, "ab", None)]
    df = create_literal_df(spark, rows, "fitted string, stated string, blank string")
    widths_df = schema.measure_widths(
        df, {"fitted": "VARCHAR", "stated": "VARCHAR(3)", "blank": "VARCHAR"}
    )
    assert collect_sorted_rows(widths_df) == [
        ("blank", None, None, 0),
        ("fitted", 3, 3, 0),
        ("stated", 4, 3, 1),
    ]
    annotated_schema = schema.schema_with_widths(df.schema, widths_df.collect())
    assert [field.metadata for field in annotated_schema] == [{"width": 3}] * 2 + [{}]
    with pytest.raises(ValueTooLongError, match="stated"):
        schema.schema_with_widths(df.schema, widths_df.collect(), strict=True)


def test_schema_migrations_are_idempotent(spark):
    def migrate(df):
        renamed_df = schema.rename_if_exists(
            schema.add_column_if_absent(df, "note", "TEXT"), "key", "flag"
        )
        return schema.text_to_bool(renamed_df, "flag", "yes")

    migrated_df = migrate(create_key_df(spark, "yes", "Yes", None))
    assert (
        collect_sorted_rows(migrated_df)
        == collect_sorted_rows(migrate(migrated_df))
        == [(False, None), (True, None), (None, None)]
    )
    with pytest.raises(ValueError, match="taken"):
        schema.rename_if_exists(migrated_df, "flag", "NOTE")
