"""Date and time expressions.

Raw exports carry dates as text. A text is a date when, with surrounding
white space removed, it reads ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` and names
a real calendar date and time. Everything else (empty text, placeholders such as
``n/d``, day-first dates, 30 February, hour 24) becomes NULL instead of failing
the job, whatever the session's ANSI setting or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, as a regular expression over the trimmed text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Label of the month group for rows without a timestamp.
NULL_MONTH = "NaT"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything that is not a real date becomes NULL.

    The layout is checked first, so ISO prefixes (``2023``), ``T`` separators
    and fractional seconds are rejected; ``try_cast`` then rejects impossible
    calendar values. No time zone is involved.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DATE_PATTERN), trimmed.try_cast("timestamp_ntz"))


def year_month(ts: Column | str, null_label: str | None = NULL_MONTH) -> Column:
    """``yyyy-MM`` of a timestamp; NULL timestamps get ``null_label``.

    The default label keeps rows without a date as a month group of their own,
    so that monthly totals add up to the grand total. Pass ``None`` to keep NULL.
    """
    month = F.date_format(_col(ts), "yyyy-MM")
    if null_label is None:
        return month
    return F.coalesce(month, F.lit(null_label))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, rounded down.

    23:00 to 01:00 the next day is 0 days; one hour backwards is -1. Integer
    arithmetic throughout: floor(x / d) = (x - pmod(x, d)) / d.
    """
    micros = _micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in fractional hours."""
    return _micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def month_start(ym: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month label, as a date (NULL for other text)."""
    return F.try_to_date(F.concat(_col(ym), F.lit("-01")), "yyyy-MM-dd")
