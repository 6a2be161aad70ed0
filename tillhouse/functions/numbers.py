"""Parsing of numbers, prices and counts from string columns.

Spark's built-in casts accept `12d`, `1e3` and `NaN`, so each parser validates the string against a regex first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import null_unless_match, remove_substring

INTEGER_PATTERN = r"\d{1,9}"
NUMBER_PATTERN = r"-?\d{1,9}(?:\.\d+)?"
MONEY = "decimal(12,2)"


def parse_whole(text: Column) -> Column:
    """Parse an unsigned integer of up to nine digits."""
    return null_unless_match(F.trim(text), INTEGER_PATTERN).cast("int")


def parse_digits(text: Column) -> Column:
    """Validate a digit string of any length. Return a string to preserve leading zeros, e.g. in barcodes."""
    return null_unless_match(F.trim(text), r"\d+")


def parse_number(text: Column) -> Column:
    """Parse a signed number in plain decimal notation as a double."""
    return null_unless_match(F.trim(text), NUMBER_PATTERN).cast("double")


def parse_price(text: Column, symbol: str = "£") -> Column:
    """Parse a price as a decimal with scale 2, so that sums are exact and independent of row order."""
    return null_unless_match(
        remove_substring(F.trim(text), symbol), NUMBER_PATTERN
    ).cast(MONEY)


def parse_quantity(number: Column) -> Column:
    """Cast a quantity to smallint, returning null on overflow."""
    return number.try_cast("smallint")


def parse_staff(text: Column) -> Column:
    """Parse a staff count, stripping stray letters from values such as `3n9`."""
    digits = F.regexp_replace(F.trim(text), "[A-Za-z]", "")
    return null_unless_match(digits, INTEGER_PATTERN).try_cast("smallint")


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the value's bucket, or null for null. Each edge is the next bucket's inclusive lower bound."""
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more label than edges")
    bucket = F.when(value >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge, label)
    return bucket


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def as_double(name: str) -> Column:
    """Cast an exact numeric column to double for output, keeping its name."""
    return F.col(name).cast("double").alias(name)
