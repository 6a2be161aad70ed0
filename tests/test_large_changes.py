"""Tests for change sets and key sets that exceed the broadcast threshold, using synthetic rows."""

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows, get_query_plan, collect_sorted_rows
from tests.conftest import session_settings
from tests.made_up import make_date_row, make_uuid, write_tables
from tests.shuffles import measure_shuffle_bytes
from tillhouse.functions import identifiers
from tillhouse.operators import joins
from tillhouse.operators.keys import find_primary_key_violations
from tillhouse.operators.rows import create_literal_df
from tillhouse.session import materialize
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse


@pytest.fixture
def small_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield spark


def test_merge_on_read_does_not_shuffle_unchanged_rows(small_broadcasts, tmp_path):
    spark = small_broadcasts
    warehouse = Warehouse(small_broadcasts, str(tmp_path))
    base_df = warehouse.replace(
        "a", spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text")
    )
    upserts_df = spark.range(0, 24_000, 40).selectExpr(
        "id", "sha2(string(-id), 256) AS text"
    )
    warehouse.commit(
        warehouse.stage_changes("a", ["id"], upserts_df, spark.range(1, 3))
    )
    expected = dict(base_df.filter("id NOT IN (1, 2)").collect()) | dict(
        upserts_df.collect()
    )

    actual, shuffle_bytes = measure_shuffle_bytes(spark, warehouse.read("a").collect)
    assert (
        sorted(actual) == sorted(expected.items()) and shuffle_bytes < 20_000 * 64 / 4
    )

    staged_df = warehouse.scan(warehouse.stage_for_reading(warehouse.snapshot("a")))
    assert sorted(staged_df.collect()) == sorted(
        actual
    ) and "Exchange" not in get_query_plan(staged_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    ("keys", "kind"), [(300, "bigint"), (20_000, "bigint"), (300, "int")]
)
def test_sparse_join_matches_regular_join_regardless_of_filter_saturation(
    small_broadcasts, how, keys, kind
):
    left_df = small_broadcasts.range(2_000).selectExpr(
        "nullif(id % 1500 - 700, 0) AS key", "id"
    )
    right_keys_df = small_broadcasts.range(keys).selectExpr(
        f"{kind}(nullif(id div 2 * 7 - 70, 0)) AS key", "-id AS other"
    )
    right_df = materialize(
        right_keys_df.withColumn("text", F.md5(F.col("other").cast("string")))
    )
    assert collect_sorted_rows(
        joins.sparse_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_primary_key_check_shuffles_fewer_bytes_than_uuid_strings(spark):
    keys_df = create_literal_df(
        spark, [(make_uuid(number),) for number in [*range(20_000), 7]], "key string"
    )
    violations, shuffle_bytes = measure_shuffle_bytes(
        spark, find_primary_key_violations(keys_df, "key").collect
    )
    assert violations == [(make_uuid(7), 2)] and shuffle_bytes < 20_000 * 36


def test_packed_keys_round_trip_without_collisions(spark):
    uuid = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    keys = [
        uuid,
        uuid.upper(),
        uuid + "\n",
        uuid.replace("-", ""),
        "j" * 15,
        "j" * 16,
        "j" * 15 + "\0",
        "é" * 8,
        "",
    ]
    packed_df = create_literal_df(
        spark, [(key,) for key in [*keys, None]], "key string"
    ).select(identifiers.pack_key(F.col("key")).alias("key"))
    unpacked_df = packed_df.distinct().select(identifiers.unpack_key(F.col("key")))
    assert collect_sorted_rows(unpacked_df) == sort_rows(
        (key,) for key in [*keys, None]
    )


def test_skewed_sale_key_is_salted_when_packed(as_at_scale, tmp_path):
    sale_uuids = [make_uuid(0), make_uuid(0), make_uuid(1), None]
    lines = [
        {"row_index": number, "date_uuid": sale_uuids[number % 4]}
        for number in range(8_000)
    ]
    data_dir = write_tables(
        tmp_path, legacy_orders=lines, date_details=[make_date_row(0, "2016-01-01")]
    )
    star = StarSchema.of_export(as_at_scale, data_dir).packed()
    joined_df = star.attach(star.lines, star.sales(), "left")
    assert "_salt" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy(F.year("sold_at")).count()) == [
        (2016, 4_000),
        (None, 4_000),
    ]
