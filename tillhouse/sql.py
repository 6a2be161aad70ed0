"""DuckDB reference queries for the jobs, written independently of the Spark code so that each validates the other.

A job's query is the `.sql` file named after it, next to its module. It can use the raw tables, the views in
`warehouse/cleaned_sources.sql` and the parser macros below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

# One parser per value type, called as `read_uuid(column)` and so on. `@` is the argument as space-trimmed text.
PARSER_MACROS = {
    "uuid": r"""CASE WHEN regexp_full_match(translate(@, '{}-', ''), '[0-9a-fA-F]{32}')
        THEN TRY_CAST(translate(@, '{}-', '') AS UUID)::VARCHAR END""",
    "date": r"""CASE WHEN regexp_matches(@, '(1[6-9]|[2-9]\d)\d\d') AND regexp_full_match(@,
            '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}'
            || '|\d{4} [A-Za-z]+ \d\d?|[A-Za-z]+ \d{4} \d\d?|\d\d? [A-Za-z]+ \d{4}|[A-Za-z]+ \d\d?, \d{4}')
        THEN coalesce(
            CASE WHEN regexp_matches(@, '^\d{4}') THEN coalesce(
                try_strptime(@, '%Y-%m-%d'), try_strptime(@, '%Y/%m/%d'), try_strptime(@, '%Y %B %d'),
                try_strptime(@, '%Y-%m-%d %H:%M:%S')) END,
            try_strptime(@, '%B %Y %d'), try_strptime(@, '%m/%d/%Y'), try_strptime(@, '%d/%m/%Y'),
            try_strptime(@, '%d %B %Y'), try_strptime(@, '%B %d, %Y'))::DATE END""",
    "time": r"CASE WHEN regexp_full_match(@, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN @ END",
    "whole": r"CASE WHEN regexp_full_match(@, '\d{1,9}') THEN TRY_CAST(@ AS INTEGER) END",
    "digits": r"CASE WHEN regexp_full_match(@, '\d+') THEN @ END",
    "number": r"CASE WHEN regexp_full_match(@, '-?\d{1,9}(\.\d+)?') THEN TRY_CAST(@ AS DOUBLE) END",
    "price": r"""CASE WHEN regexp_full_match(replace(@, '£', ''), '-?\d{1,9}(\.\d+)?')
        THEN TRY_CAST(replace(@, '£', '') AS DECIMAL(12, 2)) END""",
    "quantity": "TRY_CAST(@ AS SMALLINT)",
    "staff": r"""CASE WHEN regexp_full_match(regexp_replace(@, '[A-Za-z]', '', 'g'), '\d{1,9}')
        THEN TRY_CAST(regexp_replace(@, '[A-Za-z]', '', 'g') AS SMALLINT) END""",
    "card": r"""CASE WHEN regexp_full_match(replace(@, '?', ''), '\d{1,38}')
        THEN TRY_CAST(replace(@, '?', '') AS HUGEINT)::VARCHAR END""",
    "luhn": """list_sum([
        CASE WHEN place % 2 = 1 THEN digit::INTEGER ELSE 2 * digit::INTEGER % 10 + digit::INTEGER // 5 END
        FOR digit, place IN string_split(reverse(@), '')]) % 10 = 0""",
    "weight": r"""CASE WHEN regexp_full_match(@, '(\d{1,9} x )?-?\d{1,9}(\.\d+)?( ?(kg|g|ml|oz))?( \.)?')
        THEN coalesce(TRY_CAST(regexp_extract(@, '^(\d+) x ', 1) AS DECIMAL(9, 0)), 1)
            * TRY_CAST(regexp_extract(@, '^(\d+ x )?(-?\d+(\.\d+)?)', 2) AS DECIMAL(21, 12))
            * CASE regexp_extract(@, 'kg|g|ml|oz') WHEN 'g' THEN 0.001 WHEN 'ml' THEN 0.001
                WHEN 'oz' THEN 0.0283 ELSE 1.0 END END""",
    "phone": r"""CASE WHEN regexp_full_match(replace(@, chr(11), ' '),
            '\(?(0|(\+|(00|011)\)?[\s-]?\(?)44\)?[\s-]?(\(?0\)?[\s-]?)?)'
            || '(\d{5}\)?[\s-]?\d{4,5}|\d{4}\)?[\s-]?\d{5}|\d{4}\)?[\s-]?\d{3}[\s-]?\d{3}'
            || '|\d{3}\)?[\s-]?\d{3}[\s-]?\d{3,4}|\d{2}\)?[\s-]?\d{4}[\s-]?\d{4})([\s-]?(x|ext\.?|#)\d{3,4})?')
        THEN translate(replace(replace(@, '(0)', ''), '+44', '0'), '()- ', '') END""",
}


def statement(job: Callable) -> str | None:
    """Return a job's reference SQL as a single query over the raw tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return complete(path.read_text(encoding="utf-8")) if path.exists() else None


def complete(query: str) -> str:
    """Prepend the shared views to a query and expand its parser macros."""
    views = (PACKAGE_DIR / "warehouse" / "cleaned_sources.sql").read_text(
        encoding="utf-8"
    )
    return expand_parser_macros(f"{views}SELECT * FROM (\n{query})")


def expand_parser_macros(query: str) -> str:
    """Replace each parser macro call in a query with its SQL expression."""

    def expand_macro(match: re.Match) -> str:
        return (
            "("
            + PARSER_MACROS[match[1]].replace("@", f"trim({match[2]}::VARCHAR, ' ')")
            + ")"
        )

    return re.sub(r"\bread_(\w+)\(([\w.]+)\)", expand_macro, query)
