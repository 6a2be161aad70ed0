"""Phone number validation and normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import null_unless_match, apply_regex_replacements

# Accepted UK phone number formats.
UK_PHONE_PATTERN = r"""(?x)
    \(?
    (?: 0                                               # national lead, or
      | (?: \+ | (?:00|011) \)? [\s-]? \(? )            # a dial-out code,
        44 \)? [\s-]?                                   # the country code
        (?: \(? 0 \)? [\s-]? )?                         # and perhaps a trunk zero
    )
    (?: \d{5} \)? [\s-]? \d{4,5}                        # 5+4, 5+5
      | \d{4} \)? [\s-]? \d{5}                          # 4+5
      | \d{4} \)? [\s-]? \d{3} [\s-]? \d{3}             # 4+3+3
      | \d{3} \)? [\s-]? \d{3} [\s-]? \d{3,4}           # 3+3+3, 3+3+4
      | \d{2} \)? [\s-]? \d{4} [\s-]? \d{4}             # 2+4+4
    )
    (?: [\s-]? (?: x | ext\.? | \# ) \d{3,4} )?         # extension
"""

# Regex replacements, applied in order, that normalize a valid number to national format.
UK_PHONE_REPLACEMENTS = ((r"\(0\)", ""), (r"\+44", "0"), (r"[() -]", ""))


def parse_phone(
    text: Column,
    pattern: str = UK_PHONE_PATTERN,
    rewrites: Sequence[tuple[str, str]] = UK_PHONE_REPLACEMENTS,
) -> Column:
    """Validate a phone number against `pattern` and normalize it to national format without punctuation."""
    return apply_regex_replacements(null_unless_match(F.trim(text), pattern), rewrites)
