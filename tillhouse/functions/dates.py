"""Parsing of mixed-format dates and times of day, and arithmetic on `timestamp_ntz` columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches_fully, null_unless_match

# Formats are tried in order, so ambiguous dates are parsed as month-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "yyyy-M-d HH:mm:ss",
)
ISO_FORMAT = DATE_FORMATS[0]

MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"

# Regex for each date format field. Years start at 1600, safely after the Gregorian calendar cutover.
FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?:1[6-9]|[2-9]\d)\d\d)",
    "MMMM": f"(?i:{MONTH_NAMES.replace(',', '|')})",
    "M": "(?<month>1[0-2]|0?[1-9])",
    "d": r"(?<day>[12]\d|3[01]|0?[1-9])",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def date_format_to_regex(fmt: str) -> str:
    """Convert a date format to a regex. Only the fields in `FIELD_PATTERNS` are supported."""
    tokens = re.findall(r"y+|M+|d+|H+|m+|s+|.", fmt)
    unsupported_fields = [
        token for token in tokens if token.isalpha() and token not in FIELD_PATTERNS
    ]
    if unsupported_fields:
        raise ValueError(f"layout {fmt!r} has unsupported fields {unsupported_fields}")
    return "".join(FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)


def parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse a date that exactly matches the given format.

    The string is rewritten as an ISO date and cast. `to_date` would convert through the session time zone, and
    would throw an exception internally for every value in a different format.
    """
    text = F.trim(text)
    pattern = date_format_to_regex(fmt)
    month = F.lit("${month}")
    if "MMMM" in fmt:
        month_name = F.lower(F.regexp_substr(text, F.lit("[A-Za-z]+")))
        month = F.find_in_set(month_name, F.lit(MONTH_NAMES))
    iso_date = F.regexp_replace(
        text, rf"\A{pattern}\z", F.concat(F.lit("${year}-"), month, F.lit("-${day}"))
    )
    return F.when(
        matches_fully(text, pattern), text if fmt == ISO_FORMAT else iso_date
    ).try_cast("date")


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format in `layouts` that succeeds."""
    return F.coalesce(*(parse_date_with_format(text, fmt) for fmt in layouts))


def date_layout(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that `parse_date` would use for the string, or null if none applies."""
    return F.coalesce(
        *(F.when(parse_date_with_format(text, fmt).isNotNull(), fmt) for fmt in layouts)
    )


def parse_time(text: Column) -> Column:
    """Validate a time of day and return it as an `HH:mm:ss` string."""
    return null_unless_match(F.trim(text), date_format_to_regex("HH:mm:ss"))


def assemble_timestamp(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Build a `timestamp_ntz` from its components. Return null if any is null or the timestamp is invalid."""
    dash = F.lit("-")
    text = F.concat(year, dash, month, dash, day, F.lit(" "), F.trim(time))
    return null_unless_match(text, date_format_to_regex("yyyy-M-d HH:mm:ss")).try_cast(
        "timestamp_ntz"
    )


def expiry_day(text: Column) -> Column:
    """Return the last day a card is valid, given an expiry date formatted exactly as `MM/yy`."""
    expiry = null_unless_match(text, r"(?:0[1-9]|1[0-2])/\d\d")
    return F.last_day(F.regexp_replace(expiry, "(..)/(..)", "20$2-$1-01").cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two `timestamp_ntz` columns.

    Uses subtraction because `timestamp_diff` is affected by the session time zone and its DST transitions.
    """
    return (end - start).cast("bigint")


def fractional_seconds_between(start: Column, end: Column) -> Column:
    """Like `seconds_between`, but return a double that includes fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour, independently of the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
