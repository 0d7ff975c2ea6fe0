"""Date and time expressions.

Differences between dates count calendar boundaries crossed (the way SQL
``datediff(month, a, b)`` does), not complete units.  Parsers build the value
from its text fields with ``try_make_timestamp`` so that the result is the
same instant whatever the session time zone is, and so that impossible dates
(``02/30``, hour 25) give null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Month/day/year hour:minute with one- or two-digit month, day and hour.
US_MINUTE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# ISO-like date time with a blank or 'T' between date and time and an optional
# fraction of seconds.
ISO_SECOND_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?\z"
# Day-month-year with two-digit day and month.
DMY_PATTERN = r"^(\d{2})-(\d{2})-(\d{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_diff(start, end) -> Column:
    """Month boundaries between two dates: 12*(y2-y1) + (m2-m1)."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def minute_diff(start, end) -> Column:
    """Minute boundaries between two timestamps (10:00:59 -> 10:01:00 is 1)."""
    s = F.unix_seconds(F.date_trunc("minute", _col(start)))
    e = F.unix_seconds(F.date_trunc("minute", _col(end)))
    return ((e - s) / 60).cast("long")


def epoch_minute(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC (floor)."""
    return F.floor(F.unix_seconds(_col(ts)) / 60).cast("long")


def _fields(c: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, n + 1)]


def parse_us_minute(c) -> Column:
    """Parse ``M/D/YYYY H:MM`` text as a UTC timestamp; null if not a real time."""
    c = _col(c)
    # One match tells whether the text has this form; its fields are then cut out at
    # the separators, which takes far less time than a match for each of them.
    date, time = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    texts = (F.substring(date, -4, 4), F.substring_index(date, "/", 1),
             F.substring_index(F.substring_index(date, "/", 2), "/", -1),
             F.substring_index(time, ":", 1), F.substring_index(time, ":", -1))
    value = F.try_make_timestamp(*[t.try_cast("int") for t in texts], F.lit(0), F.lit("UTC"))
    return F.when(c.rlike(US_MINUTE_PATTERN), value)


def parse_iso_second(c, utc: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fff]`` (blank or 'T') as a timestamp.

    With ``utc=False`` the result is a zone-less timestamp whose hour, weekday
    and month are the written ones whatever the session time zone is.
    """
    c = _col(c)
    year, month, day, hour, minute, second = _fields(c, ISO_SECOND_PATTERN, 6)
    fraction = F.regexp_extract(c, ISO_SECOND_PATTERN, 7)
    seconds = (second.cast("decimal(16,6)")
               + F.when(fraction == "", F.lit(0)).otherwise(
                   F.concat(F.lit("0"), F.substring(fraction, 1, 7)).cast("decimal(16,6)")))
    if utc:
        value = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    else:
        value = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    return F.when(c.rlike(ISO_SECOND_PATTERN), value)


def parse_dmy(c) -> Column:
    """Parse ``dd-mm-yyyy`` text as a date; null if not a real date."""
    c = _col(c)
    day, month, year = _fields(c, DMY_PATTERN, 3)
    value = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DMY_PATTERN), F.to_date(value))


def minutes_between(start, end) -> Column:
    """Exact elapsed minutes between two timestamps, as a double."""
    return (F.unix_micros(_col(end).cast("timestamp"))
            - F.unix_micros(_col(start).cast("timestamp"))) / 6.0e7


# English weekday names, Monday first (index 0), as used in delay reports.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(d) -> Column:
    """English weekday name of a date (Monday ... Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(_col(d)) + 1)
