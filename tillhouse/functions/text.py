"""String matching and cleaning helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_match(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return F.when(matches_fully(text, pattern), text)


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving all others unchanged."""
    return F.coalesce(
        *(F.when(text == old, new) for old, new in replacements.items()), text
    )


def apply_regex_replacements(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) rules in order, replacing every match of each."""
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(substring))


def flatten_lines(text: Column) -> Column:
    """Join a multiline string, such as an address, into one comma-separated line."""
    return F.replace(text, F.lit("\n"), F.lit(", "))


def parse_or_raise(parser: Parser, raw_value: Column, label: str) -> Column:
    """Apply `parser`, failing the job with an error that includes `label` if a non-null value cannot be parsed."""
    parse_error = F.raise_error(F.lit(f"unreadable value in {label}"))
    return F.coalesce(parser(raw_value), F.when(raw_value.isNotNull(), parse_error))
