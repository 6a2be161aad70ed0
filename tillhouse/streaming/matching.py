"""Streaming job that joins order lines to their date records, which arrive separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, prefilter_by_keys
from tillhouse.operators.ordering import as_of_join
from tillhouse.operators.rows import all_not_null, union_all
from tillhouse.operators.winners import first_per_key
from tillhouse.session import materialize
from tillhouse.sources.landed import stream_table
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    read_new_line_messages,
    run_stream,
)
from tillhouse.warehouse.deliveries import parse_date_records
from tillhouse.warehouse.rules import DATE_RULES, ORDER_RULES
from tillhouse.warehouse.store import Snapshot, Warehouse

PAIRS = "dated_lines"
RECORDS = "dated_lines_records"
LINE_COLUMNS = ["message_id", "received_at", "date_uuid"]
RECORD_COLUMNS = ["date_uuid", "modified_at", "object_id", "time_period"]


def stream_match_sale_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Match each new order line to its sale's earliest date record that lands within a day before or after it.

    `dated_lines` contains every line, with nulls while it is unmatched. Either side can arrive late, so both
    are stored, and a stored line is rematched when another record for its sale arrives.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = ORDER_RULES.read(
        read_new_line_messages(spark, data_dir, pace).select(LINE_COLUMNS)
    )
    objects = stream_table(spark, data_dir, "bucket_objects", pace.files_per_batch)
    records = DATE_RULES.read(parse_date_records(objects)).select(RECORD_COLUMNS)

    def match_batch(batch_df: DataFrame) -> list[Snapshot]:
        batch_df = materialize(batch_df)
        new_lines = batch_df.filter(all_not_null("message_id")).select(LINE_COLUMNS)
        return _stage_matches(
            warehouse,
            new_lines,
            batch_df.filter(all_not_null(*RECORD_COLUMNS)).select(RECORD_COLUMNS),
        )

    run_stream(union_all([lines, records]), warehouse, PAIRS, match_batch, pace)
    return warehouse.read(PAIRS).select("message_id", "object_id", "time_period")


def match_within_a_day(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add the `object_id` and `time_period` of the earliest record within 24 hours of each line's arrival.

    The match is the first record at or after the start of that window, provided it is not past the end. An as-of join
    on a reversed time axis finds it without comparing every line of a sale with every record of that sale.
    """
    one_day = F.make_dt_interval(F.lit(1))
    epoch = F.lit("2000-01-01").cast("timestamp_ntz")
    received_at = F.col("received_at")
    deduplicated_df = first_per_key(
        records, ["date_uuid", "modified_at"], ["object_id", "time_period"]
    )
    joined_df = as_of_join(
        lines.withColumn("countdown", epoch - (received_at - one_day)),
        deduplicated_df.withColumn("countdown", epoch - F.col("modified_at")),
        key="date_uuid",
        time="countdown",
        event_id="message_id",
        name="record",
    )
    matched_record = F.when(
        F.col("record.modified_at") <= received_at + one_day, F.col("record")
    )
    return joined_df.select(
        *lines.columns,
        *(matched_record[name].alias(name) for name in ("object_id", "time_period")),
    )


def _stage_matches(
    warehouse: Warehouse, new_lines: DataFrame, new_records: DataFrame
) -> list[Snapshot]:
    """Stage the new date records, and upsert matches for the new lines and any stored lines those records affect."""
    stored_records = warehouse.read_like(RECORDS, new_records).filter(
        _within_batch_time_range("modified_at", new_records, "modified_at")
    )
    unseen_records = new_records.join(
        stored_records.select("object_id").distinct(), "object_id", "left_anti"
    )
    records_snapshot = warehouse.stage_append(RECORDS, unseen_records)

    stored_lines = warehouse.read_like(PAIRS, new_lines).filter(
        _within_batch_time_range("received_at", new_records, "modified_at")
    )
    affected_lines = skew_join(
        stored_lines,
        new_records.select("date_uuid").distinct(),
        "date_uuid",
        spread_by="message_id",
    )
    # A redelivered line needs no special handling: it is rematched and upserted like any other.
    lines = materialize(new_lines.union(affected_lines.select(LINE_COLUMNS)).distinct())
    candidate_records = warehouse.scan(records_snapshot).filter(
        _within_batch_time_range("modified_at", lines, "received_at")
    )
    matched_df = match_within_a_day(
        lines, prefilter_by_keys(candidate_records, lines, "date_uuid")
    )
    return [
        records_snapshot,
        warehouse.stage_changes(PAIRS, ["message_id"], matched_df),
    ]


def _within_batch_time_range(
    column: str, batch_df: DataFrame, time_column: str
) -> Column:
    """Check that `column` is within a day of the batch's time range, so Parquet statistics can skip other files."""
    one_day = F.make_dt_interval(F.lit(1))
    bounds = batch_df.agg(
        (F.min(time_column) - one_day).cast("string"),
        (F.max(time_column) + one_day).cast("string"),
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
