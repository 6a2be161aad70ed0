"""Tests for an order feed that exceeds the broadcast threshold, using synthetic rows."""

from datetime import datetime

from tests.conftest import session_settings
from tests.made_up import make_uuid, write_tables
from tests.shuffles import measure_shuffle_bytes
from tillhouse.plans.incremental.orders import merge_order_feed


def test_merge_order_feed_does_not_shuffle_unchanged_lines(spark, tmp_path):
    export_lines = {number: (make_uuid(number), "export") for number in range(20_000)}
    amended_lines = {
        number: (make_uuid(number + 1), "feed") for number in range(0, 24_000, 30)
    }
    base_message = {"kind": "amend", "received_at": datetime(2023, 1, 1)}
    data_dir = write_tables(
        tmp_path,
        legacy_orders=[
            {"row_index": number, "date_uuid": date_uuid}
            for number, (date_uuid, _) in export_lines.items()
        ],
        order_feed=[
            base_message
            | {
                "message_id": int(date_uuid[-12:], 16),
                "row_index": number,
                "date_uuid": date_uuid,
            }
            for number, (date_uuid, _) in amended_lines.items()
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        merged_df = merge_order_feed(spark, data_dir).select(
            "row_index", "date_uuid", "origin"
        )
        actual, shuffle_bytes = measure_shuffle_bytes(spark, merged_df.collect)
    assert sorted(actual) == sorted(
        (number, *line) for number, line in (export_lines | amended_lines).items()
    )
    assert shuffle_bytes < 20_000 * 36 / 2
