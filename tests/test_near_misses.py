"""Fuzz tests comparing the Spark parsers with their SQL equivalents on example values with random typos."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    EDGE_CASE_DATES,
    EDGE_CASE_PHONES,
    EDGE_CASE_PRICES,
    EDGE_CASE_WEIGHTS,
    make_uuid,
)
from tillhouse.functions import dates, identifiers, numbers, phones, weights
from tillhouse.sql import expand_parser_macros

PARSER_CASES = {
    "date": (
        dates.parse_date,
        [
            *EDGE_CASE_DATES,
            "29 February 2024",
            "May 31, 1999",
            "12/31/1999",
            "2000/1/10",
        ],
    ),
    "time": (dates.parse_time, ["23:59:59", "00:00:00", "19:30:05"]),
    "uuid": (identifiers.parse_uuid, [make_uuid(0), f"{{{make_uuid(1).upper()}}}"]),
    "card": (identifiers.parse_card, ["??0041", "1" * 38, "0"]),
    "whole": (numbers.parse_whole, ["123456789", "07"]),
    "number": (numbers.parse_number, ["-123456789.5", "0.25"]),
    "price": (numbers.parse_price, EDGE_CASE_PRICES),
    "staff": (numbers.parse_staff, ["3n9", "32767"]),
    "weight": (weights.parse_weight, EDGE_CASE_WEIGHTS),
    "phone": (
        phones.parse_phone,
        [
            *EDGE_CASE_PHONES,
            "(011) (44) (0) 1632 960 123",
            "016977 2345#123",
            "(0161) 496-0123",
        ],
    ),
}


def add_typos(text, rng):
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *"0123459 -/:.,()xgA\t\n"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("form", PARSER_CASES)
def test_parsers_agree_with_sql(spark, form):
    parser, examples = PARSER_CASES[form]
    rng = random.Random(form)
    inputs = pa.table(
        {"raw": sorted({add_typos(rng.choice(examples), rng) for _ in range(20_000)})}
    )
    connection = duckdb.connect()
    connection.register("texts", inputs)
    expected = dict(
        connection.sql(
            expand_parser_macros(f"SELECT raw, read_{form}(raw) FROM texts")
        ).fetchall()
    )
    actual = dict(
        spark.createDataFrame(inputs).select("raw", parser(F.col("raw"))).collect()
    )
    assert {
        raw: (value, expected[raw])
        for raw, value in actual.items()
        if value != expected[raw]
    } == {}
    assert sum(value is not None for value in actual.values()) > 100
