"""Typed reads of raw text fields (ratings and amounts), as Spark column expressions.

Raw documents carry numbers as text with dirt such as ' 2', 'two', '12,50' or
'n/a'.  These helpers accept only well-formed text and give NULL otherwise, so
they work whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers and signed decimals, after surrounding white space is removed.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(text: Column | str) -> Column:
    """The text without leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_as_col(text), r"^\s+|\s+$", "")


def whole_number(text: Column | str) -> Column:
    """The text read as a 32-bit whole number, else NULL ('two', empty, '2.5', overflow)."""
    s = strip_white(text)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("int"))


def decimal_number(text: Column | str) -> Column:
    """The text read as a signed decimal number (double), else NULL ('12,50', 'n/a', empty)."""
    s = strip_white(text)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def is_unparsable(text: Column | str, parsed: Column) -> Column:
    """True when a raw text is present but did not parse."""
    return _as_col(text).isNotNull() & parsed.isNull()
