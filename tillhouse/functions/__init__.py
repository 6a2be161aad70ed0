"""Column expressions for parsing and cleaning raw retail data.

Every `parse_*` function ignores leading and trailing spaces and returns null for invalid input. Wrap one
in `text.parse_or_raise` to fail on invalid input instead. All are native Spark expressions.
"""
