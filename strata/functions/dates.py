"""Wall-clock date and duration expressions over ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def pickup_date() -> Column:
    """Calendar date of the pick-up (no time zone involved)."""
    return F.to_date(F.col(PICKUP))


def pickup_month() -> Column:
    """First day of the pick-up's calendar month."""
    return F.trunc(F.col(PICKUP), "month")


def pickup_hour() -> Column:
    return F.hour(F.col(PICKUP))


def pickup_hour_start() -> Column:
    """The pick-up cut to its full hour, in wall time."""
    return pickup_date().cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), pickup_hour())


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def as_instant(wall: Column) -> Column:
    """A wall time as the instant that shows it in UTC: watermarks need instants."""
    return F.timestamp_seconds((wall - _epoch()).cast("interval second").cast("decimal(18,6)"))


def as_wall_time(instant: Column) -> Column:
    """The wall time of a whole-second instant made by :func:`as_instant`."""
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant).cast("decimal(18,6)"))


def iso_weekday() -> Column:
    """ISO day of week of the pick-up: 1 Monday to 7 Sunday."""
    return F.weekday(F.col(PICKUP)) + F.lit(1)


def duration_micros() -> Column:
    """Drop-off minus pick-up in microseconds (negative when the drop-off is earlier)."""
    # Subtracting wall times gives an interval; timestamp_diff would first read them in
    # the session's time zone and lose or gain an hour when its clocks change.
    seconds = (F.col(DROPOFF) - F.col(PICKUP)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def duration_seconds() -> Column:
    """Drop-off minus pick-up in whole seconds, fractions truncated toward zero."""
    return (duration_micros() / F.lit(1_000_000)).cast("bigint")


def duration_minutes() -> Column:
    """Drop-off minus pick-up in minutes, as a double."""
    return duration_micros() / F.lit(60_000_000.0)


def in_period(start: str, end: str) -> Column:
    """Pick-up in the half-open wall-clock interval [start, end)."""
    return (F.col(PICKUP) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(PICKUP) < F.lit(end).cast("timestamp_ntz")
    )
