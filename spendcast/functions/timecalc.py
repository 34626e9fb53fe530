"""Wall-clock time arithmetic that never depends on the session time zone.

All timestamps are ``timestamp_ntz``. Month steps keep the time of day and
clamp the day to the month's end; day counts are whole 24-hour periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_before(ts: Column, months: int) -> Column:
    """``ts`` minus ``months`` calendar months; May 31 12:50 minus 3 is Feb 28 12:50."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def plus_one_day(ts: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(1))


def whole_days(start: Column, end: Column) -> Column:
    """Completed 24-hour periods from ``start`` to ``end`` (floored, non-negative spans)."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no zone conversion applies."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_ntz(text: str) -> dt.datetime:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` into a naive datetime."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {text!r}")
