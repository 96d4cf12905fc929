"""Date and time helpers for TIMESTAMP_NTZ columns, all independent of the session time zone."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    cos,
    date_add,
    date_format,
    datediff,
    dayofyear,
    hour,
    lit,
    lpad,
    minute,
    regexp_replace,
    second,
    sin,
    to_date,
    try_subtract,
    when,
    window,
)

SAMPLING_MINUTES = 10
MINUTES_PER_DAY = 24 * 60
DAYS_PER_YEAR = 365.25
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def minute_interval(minutes: float) -> Column:
    """Return an interval literal of the given number of minutes."""
    return lit(timedelta(minutes=minutes))


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to TIMESTAMP_NTZ, or null if outside the years 1 to 9999."""
    min_micros, max_micros = (
        (bound - EPOCH) // MICROSECOND for bound in (datetime.min, datetime.max)
    )
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * when(
        microseconds.between(min_micros, max_micros), microseconds
    )


def floor_timestamp(ts: Column | str, period_minutes: int) -> Column:
    """Round ``ts`` down to the start of its period.

    This uses a tumbling window, so a projection can contain only one, and rows with a null timestamp are dropped.
    """
    return window(ts, f"{period_minutes} minutes")["start"]


def with_tick(
    df: DataFrame, interval_minutes: int = SAMPLING_MINUTES, ts: Column | str = "ts"
) -> DataFrame:
    """Add ``tick``, which is ``ts`` rounded half up to the nearest sampling interval, and drop null timestamps.

    Device clocks jitter around the interval boundary, so flooring would split each tick's readings across two ticks.
    """
    period = f"{interval_minutes} minutes"
    centered_window = window(ts, period, period, f"{interval_minutes * 30} seconds")
    return df.withColumn(
        "tick", centered_window["start"] + minute_interval(interval_minutes / 2)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def to_utc(local_ts_col: str, offset_seconds_col: str) -> Column:
    """Convert a local timestamp to UTC, or return null if the offset is null or the conversion overflows."""
    return try_subtract(
        local_ts_col, col(offset_seconds_col).try_cast("interval second")
    )


def minute_of_day(ts: Column | str) -> Column:
    return hour(ts) * 60 + minute(ts)


def with_day_and_minute(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``ts`` and add its date (``op_date``) and minute of the day (``op_minute``)."""
    time_columns = {"op_date": to_date("ts"), "op_minute": minute_of_day("ts")}
    return df.filter(col("ts").isNotNull()).withColumns(time_columns)


def decimal_hour(ts: Column | str) -> Column:
    """Return the time of day in decimal hours, at one-second precision: 13:30:00 is 13.5."""
    return hour(ts) + minute(ts) / 60 + second(ts) / 3600


def seasonal_terms(date_col: str = "op_date") -> dict[str, Column]:
    """Return annual sine and cosine terms, whose linear combination can peak on any day of the year."""
    angle = 2 * math.pi * dayofyear(date_col) / DAYS_PER_YEAR
    return {"season_sine": sin(angle), "season_cosine": cos(angle)}


def safe_date_add(start_col: str, days: Column) -> Column:
    """Add ``days`` to a date, or return null if the result would exceed ``date.max``."""
    return when(
        days <= datediff(lit(date.max), start_col),
        date_add(start_col, days.try_cast("int")),
    )


def date_key(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return date_format(date_col, "yyyyMMdd")


def parse_date_key(date_key: Column) -> Column:
    """Parse a ``yyyyMMdd`` key, or return null unless it is exactly eight digits forming a valid date."""
    iso_date = regexp_replace(date_key, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return when(date_key.rlike(r"\A\d{8}\z"), iso_date.try_cast("date"))


def run_id(pulled_at: Column | str) -> Column:
    """Format a pull timestamp as the ``yyyyMMdd_HHmm`` run ID under which the pull is archived."""
    time_of_day = (hour(pulled_at) * 100 + minute(pulled_at)).cast("string")
    return concat(date_key(to_date(pulled_at)), lit("_"), lpad(time_of_day, 4, "0"))


def run_start(run_id: str) -> datetime:
    """Parse a ``yyyyMMdd_HHmm`` run ID into a datetime at the start of that minute."""
    return datetime.strptime(run_id, "%Y%m%d_%H%M")
