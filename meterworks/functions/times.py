"""Date and time arithmetic on timezone-naive timestamps.

Meter clocks have no time zone. These helpers never convert to a timezone-aware timestamp, so results are
independent of the session time zone and daylight saving time.
"""

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH_SHIFT_DAYS = 1_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def end_of_previous_day(day: date) -> datetime:
    """Return the last microsecond of the previous day."""
    return start_of_day(day) - timedelta(microseconds=1)


def subtract_months(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the resulting month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


def epoch_seconds(ts_expr: str) -> Column:
    """Convert a timestamp column or SQL expression to seconds since the Unix epoch, rounding down.

    Spark truncates toward the epoch, so pre-1970 timestamps (from reset clocks) are shifted past it before conversion.
    """
    return F.expr(
        f"IF({ts_expr} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({ts_expr}),"
        f" unix_timestamp({ts_expr} + INTERVAL {_EPOCH_SHIFT_DAYS} DAYS) - {_EPOCH_SHIFT_DAYS * SECONDS_PER_DAY})"
    )


def epoch_microseconds(ts_expr: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(
        f"bigint(CAST({ts_expr} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * {MICROSECONDS_PER_SECOND})"
    )


def period_number(ts_expr: str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period (e.g. minute, hour or day) containing a timestamp."""
    return F.floor(epoch_seconds(ts_expr) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + period_index * F.expr(
        f"INTERVAL {period_seconds} SECONDS"
    )


def ceil_period_number(ts_expr: str, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after a timestamp."""
    return period_number(f"{ts_expr} - INTERVAL 1 MICROSECOND", period_seconds) + 1


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the elapsed days, truncated toward zero. Unlike ``datediff``, this accounts for the time of day."""
    return F.extract(
        F.lit("DAY"), end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    )


def hours_interval(hours: int) -> Column:
    """Return an interval literal for the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")
