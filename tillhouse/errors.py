"""Exceptions that fail a job, and a helper that raises them from a DataFrame of violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 10


class TillhouseError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class SourceError(TillhouseError):
    """A source is missing, unreachable or in an unsupported format."""


class UnreadableValueError(TillhouseError):
    """A value does not match its column's expected format in strict mode."""


class ValueTooLongError(TillhouseError):
    """A string exceeds its column's maximum length in strict mode."""


class KeyViolationError(TillhouseError):
    """A primary or foreign key constraint is violated."""


class WriteError(TillhouseError):
    """A table could not be written as requested."""


def raise_on_violations(
    violations_df: DataFrame, error_class: type[TillhouseError], message: str
) -> None:
    """Raise `error_class` if `violations_df` is not empty, including a sample of distinct rows in the message.

    The sampled rows end up in logs, so pass only columns that locate the violation, never customer data.
    """
    examples = violations_df.distinct().take(MAX_ERROR_EXAMPLES)
    if examples:
        locations = sorted(".".join(str(value) for value in row) for row in examples)
        raise error_class(f"{message}: {', '.join(locations)}")
