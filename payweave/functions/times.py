"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

Several Spark functions (``date_trunc``, ``unix_micros``, ``timestampdiff``, ``datetime``
literals) convert through the session time zone and shift timestamps that fall in a daylight-saving
gap. The expressions here do not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    to_date,
    trunc,
    unix_date,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (epoch_micros(end) - epoch_micros(start)) / 1e6


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    day = to_date(time)
    # Casting an interval truncates to whole seconds, so scale it up first to keep microseconds.
    micros_since_midnight = ((time - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "bigint"
    )
    return unix_date(day) * (timedelta(days=1) // MICROSECOND) + micros_since_midnight


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_date(time), "week")


def period_start(time: Column | str, minutes: int) -> Column:
    """Floor a timestamp to the start of its tumbling window; ``minutes`` must divide 60."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"a period of {minutes} minutes does not divide an hour")
    start_minute = (floor(minute(time) / minutes) * minutes).cast("int")
    midnight = to_date(time).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time), mins=start_minute)
