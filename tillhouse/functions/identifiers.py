"""Normalization of UUIDs and payment card numbers to a canonical form for use as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches_fully, null_unless_match, remove_substring

UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
UUID_BYTES = 16
MAX_CARD_DIGITS = 38
BIGINT_DIGITS = 19
# The largest even number of digits that always fits in a bigint.
CHUNK_DIGITS = 18
# Luhn sum contribution of each digit pair, 00 to 99: the left digit is doubled and the result's digits are summed.
LUHN_PAIR_SUMS = [
    sum(divmod(2 * left, 10)) + right for left in range(10) for right in range(10)
]


def parse_uuid(text: Column) -> Column:
    """Normalize 32 hex digits to a lowercase 8-4-4-4-12 UUID, ignoring case, braces and hyphens in the input."""
    digits = null_unless_match(F.translate(F.trim(text), "{}-", ""), r"\p{XDigit}{32}")
    # Fast path: nearly all values are already hyphenated correctly, and checking is much cheaper than reformatting.
    return F.lower(
        F.when(matches_fully(text, UUID_PATTERN), text).otherwise(
            _hyphenate_uuid(digits)
        )
    )


def pack_key(text: Column) -> Column:
    """Encode a string as a collision-free binary key. A lowercase UUID takes 16 bytes instead of 36.

    Other strings of 16 bytes or more get an extra trailing byte so they cannot collide with a packed UUID.
    """
    encoded = text.cast("binary")
    num_bytes = F.octet_length(text)
    is_uuid = (num_bytes == 36) & matches_fully(
        text, UUID_PATTERN.replace(r"\p{XDigit}", "[0-9a-f]")
    )
    return (
        F.when(num_bytes < UUID_BYTES, encoded)
        .when(is_uuid, F.unhex(F.replace(text, F.lit("-"))))
        .otherwise(F.concat(encoded, F.lit(b"\0")))
    )


def unpack_key(packed: Column) -> Column:
    """Decode a binary key produced by `pack_key` back to the original string."""
    num_bytes = F.octet_length(packed)
    return (
        F.when(num_bytes < UUID_BYTES, packed.cast("string"))
        .when(num_bytes == UUID_BYTES, _hyphenate_uuid(F.lower(F.hex(packed))))
        .otherwise(F.substring(packed, 1, num_bytes - 1).cast("string"))
    )


def parse_card(text: Column) -> Column:
    """Strip `?` characters and leading zeros from a card number. Return a string, since some exceed 64 bits."""
    digits = null_unless_match(
        remove_substring(F.trim(text), "?"), rf"\d{{1,{MAX_CARD_DIGITS}}}"
    )
    return F.regexp_replace(digits, r"\A0+(?=\d)", "")


def card_from_integer(number: Column) -> Column:
    """Convert a bigint card number to the canonical string form returned by `parse_card`."""
    return F.when(number >= 0, number.cast("string"))


def passes_luhn(text: Column) -> Column:
    """Return whether a string of up to 38 digits passes the Luhn check, or null for any other string."""
    padded = F.concat(
        F.lit("0" * 3 * CHUNK_DIGITS),
        null_unless_match(text, rf"\d{{1,{MAX_CARD_DIGITS}}}"),
    )
    checksum = F.lit(0)
    for offset in range(0, MAX_CARD_DIGITS, CHUNK_DIGITS):
        num_digits = min(CHUNK_DIGITS, MAX_CARD_DIGITS - offset)
        checksum += _luhn_sum(
            F.substring(padded, -(offset + num_digits), num_digits).cast("bigint"),
            num_digits,
        )
    return checksum % 10 == 0


def integer_passes_luhn(number: Column) -> Column:
    """Like `passes_luhn`, but for a bigint, which avoids string operations. Return null for negative numbers."""
    return F.when(number >= 0, _luhn_sum(number, BIGINT_DIGITS) % 10 == 0)


def _hyphenate_uuid(digits: Column) -> Column:
    return F.regexp_replace(digits, r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _luhn_sum(number: Column, num_digits: int) -> Column:
    """Compute the Luhn sum of the last `num_digits` digits, two digits at a time.

    Plain arithmetic supports Spark codegen, whereas a higher-order `aggregate` over an array would be interpreted.
    """
    pair_sums = F.split(F.lit(" ".join(map(str, LUHN_PAIR_SUMS))), " ").cast(
        "array<int>"
    )
    pairs = [
        F.call_function("div", number, F.lit(10**exponent)) % 100
        for exponent in range(0, num_digits, 2)
    ]
    return sum(F.get(pair_sums, pair.cast("int")) for pair in pairs)
