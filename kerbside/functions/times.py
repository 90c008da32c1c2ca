"""Calendar arithmetic on wall-clock timestamps.

Taxi meters record local time without a time zone (``timestamp_ntz``). ``date_trunc``,
``date_format``, ``unix_timestamp`` and ``timestamp_diff`` first convert such values to the session
time zone, which shifts 02:30 to 03:30 when daylight saving time starts. These expressions avoid
that conversion, so their results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    to_date,
    trunc,
    weekday,
)

from kerbside.functions.numbers import integer_divide

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)
HOURS_IN_WEEK = 7 * 24


def wall_clock(moment: dt.date | str) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return lit(str(moment)).cast("timestamp_ntz")


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + make_dt_interval(hours=hour(time))


def minute_start(time: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return day_start(time) + make_dt_interval(hours=hour(time), mins=minute(time))


def month_start(time: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than ``month_label``."""
    return trunc(to_date(time), "month")


def month_label(time: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(month_start(time), "yyyy-MM")


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time) + 1


def hour_of_week(time: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(time) * 24 + hour(time)


def interval_to_whole_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, truncating toward zero."""
    return interval.cast("bigint")


def interval_to_fractional_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return integer_divide(interval, lit(dt.timedelta(microseconds=1))) / 1e6


def is_on_dates(time: str, dates: Iterable[dt.date]) -> Column:
    """Return true where the timestamp falls on one of the given dates.

    Consecutive dates are merged into range predicates so Parquet scans can skip row groups using
    their statistics; filtering on ``to_date(time)`` would read them all. The predicates are nested
    as a binary search, because faulty clocks can spread rows across hundreds of dates.
    """
    ranges: list[list[dt.date]] = []
    for date in sorted(set(dates)):
        if ranges and date - ranges[-1][1] == DAY:
            ranges[-1][1] = date
        else:
            ranges.append([date, date])
    if not ranges:
        return lit(False)
    lower_bounds = [f"`{time}` >= timestamp_ntz'{start}'" for start, _ in ranges]
    upper_bounds = [
        f"`{time}` <= timestamp_ntz'{end} 23:59:59.999999'" for _, end in ranges
    ]

    def build_predicate(low: int, high: int) -> str:
        """Build SQL that excludes the gaps between ranges ``low`` through ``high``.

        Assumes the timestamp lies between the start of range ``low`` and the end of range ``high``.
        """
        if low == high:
            return "true"
        mid = (low + high) // 2
        left = build_predicate(low, mid)
        right = build_predicate(mid + 1, high)
        return (
            f"({upper_bounds[mid]} AND {left} OR {lower_bounds[mid + 1]} AND {right})"
        )

    return expr(
        f"{lower_bounds[0]} AND {upper_bounds[-1]} AND {build_predicate(0, len(ranges) - 1)}"
    )


def epoch_micros(time: str) -> Column:
    """Return whole microseconds since 1970-01-01 00:00, without time zone conversion."""
    elapsed = (col(time) - wall_clock(dt.date(1970, 1, 1))).cast("interval second")
    return (elapsed.cast("decimal(20,6)") * 10**6).cast("bigint")
