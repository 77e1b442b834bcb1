"""Time columns for visits: strict ISO-8601 parsing and UTC day arithmetic.

Every function here builds a Spark column expression; nothing runs in Python.
Results never depend on the session time zone: instants are computed from the
text fields and the offset, and days from whole epoch seconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A visit time must be the whole text: date, 'T', HH:MM, optional :SS with up to
# nine fraction digits, then 'Z' or an offset +HH, +HH:MM or +HH:MM:SS.  The text
# is upper-cased first, so 't' and 'z' are accepted too.
# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 offset sign,
# 8 offset hours, 9 offset minutes, 10 offset seconds.
ISO_OFFSET_TIME = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.\d{0,9})?)?"
    r"(?:Z|([+-])(\d{2})(?::(\d{2})(?::(\d{2}))?)?)\z"
)



def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str) -> Column:
    """UTC epoch second of an ISO-8601 time with offset, NULL when the text is not one.

    The whole text must match `ISO_OFFSET_TIME`; that rules out everything
    Spark's lenient timestamp cast would otherwise accept (no offset, a space
    for 'T', zone names, short years).  The matching text, with ':00' seconds
    added when they are missing, is then read by the native string-to-timestamp
    cast, which rejects impossible dates, second 60, hour 24 and offsets beyond
    18:00.  An offset is always present, so the session time zone never
    matters; `unix_seconds` rounds toward negative infinity.
    """
    t = F.upper(_as_col(text))
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 64))
    )
    return F.when(t.rlike(ISO_OFFSET_TIME), F.unix_seconds(with_seconds.try_cast("timestamp"))).cast("long")


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch second (NULL stays NULL)."""
    return F.date_from_unix_date(F.floor(_as_col(epoch) / SECONDS_PER_DAY).cast("int"))


def day_start(date: Column | str) -> Column:
    """Epoch second of 00:00:00 UTC on a date."""
    return F.unix_date(_as_col(date)).cast("long") * SECONDS_PER_DAY


def day_end(date: Column | str) -> Column:
    """Epoch second of 23:59:59 UTC on a date."""
    return day_start(date) + (SECONDS_PER_DAY - 1)


def floor_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down, independent of the session zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def timestamp_utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return utc_date(floor_seconds(ts))


def epoch_of_date(d: _dt.date | str) -> int:
    """Epoch second of 00:00:00 UTC on a Python date (driver-side constant for filters)."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return (d - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def as_date(d: _dt.date | str | None) -> _dt.date | None:
    """Normalise a date argument given as text or date."""
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(d)
