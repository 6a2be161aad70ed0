"""Offline tests for the readers and writers. All URLs, API keys and corrupt files are synthetic."""

import csv
import io
import json
import time
import uuid
from urllib.error import HTTPError, URLError

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import sort_rows, collect_sorted_rows
from tillhouse.errors import SourceError
from tillhouse.operators.rows import create_literal_df
from tillhouse.sources import rest, unknown
from tillhouse.sources.csv_text import parse_csv_records, find_malformed_csv_records
from tillhouse.sources.documents import extract_table_records
from tillhouse.sources.json_tables import find_invalid_json, parse_json_records
from tillhouse.sources.objects import read_object
from tillhouse.warehouse.store import Warehouse

CSV_CELL_STRATEGY = st.text('a,"\r\n é😀\\', max_size=6)
NO_DELAY_POLICY = rest.RequestPolicy(requests_per_second=1e6, backoff_seconds=0.0)


def create_files_df(spark, *bodies):
    return create_literal_df(spark, list(enumerate(bodies)), "file int, body string")


@given(
    st.lists(st.tuples(CSV_CELL_STRATEGY, CSV_CELL_STRATEGY), min_size=30, max_size=30)
)
def test_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("b", "a"), *records])
    parsed_df = parse_csv_records(
        create_files_df(spark, buffer.getvalue()), {"a": "a", "b": "b"}, null_marks=()
    )
    assert collect_sorted_rows(parsed_df) == sort_rows((0, a, b) for b, a in records)


def test_csv_header_is_resolved_per_file(spark):
    files_df = create_files_df(
        spark, "a,b\n1,NULL\n\n2\n3,4,5\n", '\r\n"b",c\r\n6,7', "", None
    )
    assert collect_sorted_rows(parse_csv_records(files_df, {"a": "a", "b": "b"})) == [
        (0, "1", None),
        (1, None, "6"),
    ]
    assert collect_sorted_rows(find_malformed_csv_records(files_df)) == [
        (0, 2, 2, 1, "2"),
        (0, 3, 2, 3, "3,4,5"),
    ]


def test_long_csv_field_is_not_truncated(spark):
    field = 'ab""\n,' * 100_000
    assert parse_csv_records(
        create_files_df(spark, f'a\n"{field}"'), {"a": "a"}
    ).first().a == field.replace('""', '"')


def test_record_and_column_oriented_json_parse_to_same_records(spark):
    by_record = [{"a": 1, "b": "x"}, {"b": "y", "c": 0}, None, 3]
    by_column = {"b": {"9": "y", "0": "x"}, "a": {"0": 1}, "c": {"5": 0}}
    files_df = create_files_df(
        spark,
        json.dumps(by_record),
        json.dumps(by_column),
        json.dumps(by_record)[:-1],
        None,
        "7",
    )
    expected = [
        (file_id, *record) for file_id in (0, 1) for record in [("1", "x"), (None, "y")]
    ]
    assert (
        collect_sorted_rows(parse_json_records(files_df, {"a": "a", "b": "b"}))
        == expected
    )
    assert collect_sorted_rows(find_invalid_json(files_df)) == [(2,), (3,)]


def test_unexpected_json_member_does_not_drop_valid_records(spark):
    files_df = create_files_df(
        spark,
        '[{"c": 1, "c": 2, "a": "x"}]',
        '[[{"a": "inner"}], "", "{}", {"a": "x"}, true]',
        '{"b": [1, 2], "c": 3, "a": {"0": "x"}}',
        '{"a": {"0": "x"}, "b": "flat"}',
    )
    assert collect_sorted_rows(parse_json_records(files_df, {"a": "a", "b": "b"})) == [
        (file_id, "x", None) for file_id in range(4)
    ]


def test_read_object_infers_format_from_content_type_or_extension(spark, tmp_path):
    (tmp_path / "table.csv").write_text(',a\n0,"x\ny"\n1,N/A\n')
    (tmp_path / "table.dat").write_text('\ufeff{"a": {"0": "x"}}')
    (tmp_path / "table.jsonl").write_text('{"a": 1}\n{"b": 2}\n')

    def read_rows(filename, *args, **kwargs):
        return collect_sorted_rows(
            unknown.pivot_unknown_fields(
                read_object(spark, f"{tmp_path}/{filename}", *args, **kwargs).records
            )
        )

    assert read_rows("table.jsonl", {"first": "a"}) == [("1", None), (None, "2")]
    fields = {"row": "", "a": "a", "absent": "absent"}
    assert read_rows("table.csv", fields, multi_line=True) == [
        ("0", "x\ny", None),
        ("1", None, None),
    ]
    assert read_rows("table.dat", {"a": "a"}, "application/json") == [("x",)]
    with pytest.raises(SourceError, match="no reader"):
        read_object(spark, f"{tmp_path}/table.dat", fields)


def test_read_object_rejects_mismatched_csv_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(SourceError, match="different headers"):
        read_object(spark, str(tmp_path), {"a": "a", "b": "b"}, "text/csv")


@pytest.mark.parametrize("most_columns", [2, 200])
def test_unknown_columns_preserve_values_regardless_of_name(
    spark, monkeypatch, most_columns
):
    monkeypatch.setattr(unknown, "MOST_COLUMNS", most_columns)
    by_record = [
        {"a": "1", "A": 7, "": "blank", "x.y": None},
        3,
        {"a": "2", "x.y": "z", "X.Y": "Z"},
    ]
    by_column = {
        "a": {"0": "3", "1": "4"},
        "A": {"0": 8, "9": "no record"},
        "note": "no column",
    }
    files_df = create_files_df(spark, json.dumps(by_record), json.dumps(by_column))
    table_df = Warehouse(spark).replace(
        "t",
        unknown.pivot_unknown_fields(
            parse_json_records(files_df, {"a": "a"}, unknown=True)
        ),
    )
    expected = [
        ("1", "", "blank"),
        ("1", "A", "7"),
        ("2", "X.Y", "Z"),
        ("2", "x.y", "z"),
        ("3", "A", "8"),
    ]
    assert (
        table_df.count() == 4
        and collect_sorted_rows(
            table_df.select("a", F.inline(unknown.collect_unknown_fields(table_df)))
        )
        == expected
    )


def test_read_object_raises_on_truncated_json(spark, tmp_path):
    (tmp_path / "table.json").write_text('{"a": {"0": "x"')
    with pytest.raises(SourceError, match="table.json"):
        read_object(spark, f"{tmp_path}/table.json", {"a": "a"})


def test_table_header_is_resolved_per_page(spark):
    pages = ["Title\na\tb\n1\t2\n3\t", "b\tc\ta\ta\n4\t5\t6\t7\t8\n9\t", "Cover", None]
    documents_df = create_literal_df(spark, [(pages,), (None,)], "pages array<string>")
    assert collect_sorted_rows(extract_table_records(documents_df, ["a", "b"])) == [
        ("1", "2"),
        ("3", None),
        ("6", "4"),
        (None, "9"),
    ]


def test_supports_custom_page_extractor(spark):
    def split_pipe_delimited(page):
        return F.transform(F.split(page, ";"), lambda line: F.split(line, r"\|"))

    documents_df = create_literal_df(spark, [(["b|a;1|2"],)], "pages array<string>")
    assert collect_sorted_rows(
        extract_table_records(documents_df, ["a"], split_pipe_delimited)
    ) == [("2",)]


def test_retries_only_transient_failures():
    def simulate_request(*statuses):
        status_iter = iter(statuses)
        return rest.RateLimitedConnection(
            lambda _: (next(status_iter), "body"), NO_DELAY_POLICY
        ).request("target")[:2]

    assert simulate_request(None, 429, 503, 200) == (4, 200)
    assert simulate_request(500, 500, 500, 599, 200) == (4, 599)
    assert simulate_request(404, 200) == (1, 404)


def test_enforces_per_connection_rate_limit():
    request_times = []
    policy = rest.RequestPolicy(
        requests_per_second=100, connections=4, backoff_seconds=0.0
    )
    connection = rest.RateLimitedConnection(
        lambda _: request_times.append(time.monotonic()) or (429, None), policy
    )
    for _ in range(2):
        connection.request("target")
    assert len(request_times) == 8 and request_times[-1] - request_times[0] >= 7 * 0.039


def test_http_errors_are_returned_as_responses(monkeypatch):
    def failing_urlopen(request, timeout):
        if request.full_url.endswith("/slow"):
            raise URLError("timed out")
        raise HTTPError(
            request.full_url,
            429,
            "",
            {},
            io.BytesIO(request.get_header("X-key").encode()),
        )

    monkeypatch.setattr(rest, "urlopen", failing_urlopen)
    service = rest.HttpService("https://stores.invalid")
    assert service.get("https://stores.invalid/busy", {"x-key": "made-up"}) == (
        429,
        "made-up",
    )
    assert service.get("https://stores.invalid/slow", {}) == (None, None)
