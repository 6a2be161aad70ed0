"""Test the value parsers against hand-computed results. All values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import session_settings
from tillhouse.functions import dates, identifiers, numbers, phones, text, weights
from tillhouse.functions.json_text import parse_json_object
from tillhouse.operators.rows import create_literal_df

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def apply_rule(spark, rule, values, kind="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"raw {kind}")
    return dict(df.select("raw", rule(F.col("raw"))).collect())


def assert_rule_results(spark, rule, expected, invalid_values=(), kind="string"):
    expected = {**expected, **dict.fromkeys(invalid_values), None: None}
    assert apply_rule(spark, rule, expected, kind) == expected


def reference_luhn_check(digits):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 if value > 9 else value for value in weighted_digits) % 10 == 0


def test_parse_uuid_normalizes_format_variants(spark):
    variants = [
        UUID,
        UUID.upper(),
        f" {{{UUID}}} ",
        UUID.replace("-", ""),
        f"-{UUID[:3]}}}{UUID[3:]}",
    ]
    invalid_values = [
        "",
        UUID[1:],
        f"{UUID}0",
        f"{UUID}\n",
        f"{{ {UUID}}}",
        UUID.replace("f", "g"),
    ]
    assert_rule_results(
        spark, identifiers.parse_uuid, dict.fromkeys(variants, UUID), invalid_values
    )


def test_card_parsing_strips_question_marks_and_leading_zeros_without_truncating(spark):
    expected = {"??4111": "4111", " 0041?1 ": "411", "000": "0", "9" * 38: "9" * 38}
    assert_rule_results(
        spark,
        identifiers.parse_card,
        expected,
        ["", "???", "4111 1111", "41**", "-5", "9" * 39, "? 41"],
    )
    assert_rule_results(
        spark,
        identifiers.card_from_integer,
        {0: "0", 2**63 - 1: str(2**63 - 1)},
        [-1],
        kind="bigint",
    )


def test_luhn_accepts_zero_check_digit(spark):
    expected = {
        "4111111111111111": True,
        "5105105105105100": True,
        "0": True,
        "4111111111111112": False,
    }
    assert_rule_results(spark, identifiers.passes_luhn, expected, ["", "12x", "1x2"])


@given(st.lists(st.text("0123456789", max_size=37), min_size=20, max_size=20))
def test_luhn_matches_reference_for_every_check_digit(spark, payloads):
    cards = [
        payload + digit for payload in [*payloads, "9" * 37] for digit in "0123456789"
    ]
    assert apply_rule(spark, identifiers.passes_luhn, cards) == {
        card: reference_luhn_check(card) for card in cards
    }


@given(st.lists(st.integers(0, 2**63 - 1), min_size=50, max_size=50))
def test_integer_luhn_matches_string_reference(spark, cards):
    expected = {
        card: reference_luhn_check(str(card))
        for card in [*cards, *range(2**63 - 10, 2**63)]
    }
    assert_rule_results(
        spark, identifiers.integer_passes_luhn, expected, [-18], kind="bigint"
    )


def test_parse_date_handles_all_supported_formats(spark):
    variants = [
        "2001-03-04",
        "2001/3/4",
        "2001 March 04",
        "mARCH 2001 4",
        "03/04/2001",
        "4 March 2001",
    ]
    variants += ["March 4, 2001", "2001-03-04 10:00:00", " 2001-3-4 "]
    expected = {
        **dict.fromkeys(variants, date(2001, 3, 4)),
        "13/04/2001": date(2001, 4, 13),
    }
    invalid_values = [
        "junk",
        "2001-02-30",
        "1900-02-29",
        "1599-12-31",
        "2001 Mar 04",
        "2001-03",
        "2001-03-04 24:00:00",
    ]
    assert_rule_results(spark, dates.parse_date, expected, invalid_values)


def test_custom_date_formats_must_use_supported_patterns(spark):
    day_first = dict.fromkeys(["3/4/2001", "3.4.2001"], date(2001, 4, 3))
    assert_rule_results(
        spark,
        lambda raw: dates.parse_date(raw, ["d/M/yyyy", "d.M.yyyy"]),
        day_first,
        ["3x4x2001"],
    )
    with pytest.raises(ValueError, match="unsupported"):
        dates.date_format_to_regex("yy-M-d")


def test_timestamps_ignore_session_dst_transitions(with_clock_changes):
    def build_timestamp(time):
        return dates.assemble_timestamp(F.lit(2023), F.lit(3), F.lit(26), time)

    spark = with_clock_changes
    dst_gap_time = "01:30:00"
    assert_rule_results(
        spark,
        build_timestamp,
        {dst_gap_time: datetime(2023, 3, 26, 1, 30)},
        ["24:00:00", "1:30:00", "01:30"],
    )
    assert_rule_results(
        spark,
        lambda time: dates.hour_start(build_timestamp(time)),
        {dst_gap_time: datetime(2023, 3, 26, 1)},
    )
    midnight = build_timestamp(F.lit("00:00:00"))
    assert_rule_results(
        spark,
        lambda time: dates.seconds_between(midnight, build_timestamp(time)),
        {dst_gap_time: 5400, "03:00:00": 10800},
    )


def test_card_expiry_is_last_day_of_month(spark):
    assert_rule_results(
        spark,
        dates.expiry_day,
        {"02/24": date(2024, 2, 29)},
        ["13/24", "2/24", " 02/24", "02/2024"],
    )


def test_parse_phone_normalizes_uk_numbers(spark):
    expected = {
        "+44(0)20 7946 0123": "02079460123",
        "(0161) 496 0123": "01614960123",
        "+441632960123": "01632960123",
        "0044 20 7946 0123": "00442079460123",
        "020 7946 0123 x123": "02079460123x123",
        "020-7946-0123#1234": "02079460123#1234",
    }
    assert_rule_results(
        spark,
        phones.parse_phone,
        expected,
        ["", "+49(0) 301234567", "202-555-0100", "020  7946 0123"],
    )


def test_parse_weight_converts_to_kilograms(spark):
    kilograms = {
        "1.6kg": "1.6",
        "590g": "0.59",
        "400ml": "0.4",
        "16oz": "0.4528",
        "12 x 100g": "1.2",
    }
    kilograms |= {
        "77g .": "0.077",
        "5": "5",
        "100 g": "0.1",
        "999999999 x 999999999": "999999998000000001",
    }
    expected = {raw: Decimal(value) for raw, value in kilograms.items()}
    assert_rule_results(
        spark,
        weights.parse_weight,
        expected,
        ["3x2g", "2lb", "1KG", "kg", "1  kg", "1.kg"],
    )


def test_weight_class_uses_unrounded_kilograms(spark):
    expected = {
        "1.99999999999999999999": "Light",
        "2000g": "Mid_Sized",
        "40": "Heavy",
        "7 x 20kg": "Truck_Required",
    }
    # The 2 kg boundary is 70.671378091872791519434... ounces.
    expected |= {
        "70.67137809187279152oz": "Mid_Sized",
        "70.671378091872791519434oz": "Light",
    }
    assert_rule_results(
        spark,
        lambda raw: weights.weight_class(weights.parse_weight(raw)),
        expected,
        ["heavy"],
    )


def test_parse_price_rounds_half_away_from_zero(spark):
    prices = {
        "£9.99": "9.99",
        "1.005": "1.01",
        "-£1.005": "-1.01",
        "3£": "3",
        "£1.00" + "4" * 60: "1",
    }
    expected = {raw: Decimal(value) for raw, value in prices.items()}
    assert_rule_results(
        spark, numbers.parse_price, expected, ["£1,249.00", "£ 5", "£", "1e3", "$5"]
    )


def test_numeric_parsers_are_stricter_than_casts(spark):
    assert_rule_results(
        spark,
        numbers.parse_number,
        {"-1.5": -1.5, " 3 ": 3.0},
        ["N/A", "NaN", "12d", "1e3", "+1", "\t1"],
    )
    assert_rule_results(
        spark,
        numbers.parse_whole,
        {"007": 7, "999999999": 999_999_999},
        ["1234567890", "-1", "1.0", "٣"],
    )
    assert_rule_results(spark, numbers.parse_digits, {"0012": "0012"}, ["", "1-2"])
    assert_rule_results(
        spark,
        numbers.parse_staff,
        {"J78": 78, "3n9": 39, "32767": 32767},
        ["32768", "abc", "3 9"],
    )
    assert_rule_results(
        spark, numbers.parse_quantity, {-32768: -32768, 0: 0}, [32768], kind="bigint"
    )


def test_replace_values_requires_exact_match(spark):
    assert_rule_results(
        spark,
        lambda raw: text.replace_values(raw, {"GGB": "GB"}),
        {"GGB": "GB", "GGBR": "GGBR"},
    )


def test_strict_parsing_allows_null_and_raises_on_invalid_values(spark):
    def parse_strict(raw):
        return text.parse_or_raise(numbers.parse_whole, raw, "day")

    assert_rule_results(spark, parse_strict, {"07": 7})
    with pytest.raises(PySparkException, match="unreadable value in day"):
        apply_rule(spark, parse_strict, ["seven"])


def test_parse_json_object_requires_single_valid_object(spark):
    expected = {'{"a": 10}': "10", ' {"A": 1, "a": "x", "b": []}\n': "x"}
    invalid_values = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a": NaN}',
        "",
    ]
    invalid_values += [
        '{"a": "\\q", "b": 1}',
        '{"a": 1, "b": "\t"}',
        '{"a": 1, "b": [tru]}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    assert_rule_results(
        spark, lambda raw: parse_json_object(raw, ["a"])["a"], expected, invalid_values
    )


def test_parse_date_accepts_day_skipped_by_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert_rule_results(
            spark, dates.parse_date, {"30 December 2011": date(2011, 12, 30)}
        )
