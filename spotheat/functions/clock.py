"""Conversions between instants (``timestamp``) and local wall-clock times (``timestamp_ntz``).

Spark's casts between the two use the session time zone. These functions use offsets from the epoch
instead, so results do not depend on the session configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    convert_timezone,
    date_format,
    date_sub,
    expr,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
)

UTC = "UTC"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def wall_clock_seconds(local_time: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, ignoring time zones and DST."""
    return (local_time - _epoch_ntz()).cast("bigint")


def local_to_epoch_seconds(local_time: Column, zone: str) -> Column:
    """Convert ``local_time`` in ``zone`` to Unix epoch seconds.

    Nonexistent or ambiguous times at a DST transition use the offset from before the transition.
    """
    if zone != UTC:
        local_time = convert_timezone(lit(zone), lit(UTC), local_time)
    return wall_clock_seconds(local_time)


def epoch_to_local_times(epoch_seconds: Column, zone: str) -> Column:
    """Return an array of all local times that ``local_to_epoch_seconds`` maps to ``epoch_seconds``.

    The array has two elements in the hour after clocks spring forward and none in the hour after they fall back.
    """
    at_current_offset = to_local_time(timestamp_seconds(epoch_seconds), zone)
    at_previous_day_offset = add_hours(
        to_local_time(timestamp_seconds(epoch_seconds - DAY_SECONDS), zone), 24
    )
    candidates = array_distinct(array(at_current_offset, at_previous_day_offset))
    return F.filter(
        candidates,
        lambda local_time: local_to_epoch_seconds(local_time, zone) == epoch_seconds,
    )


def to_local_time(timestamp: Column | str, zone: str = UTC) -> Column:
    """Convert ``timestamp`` to local time (``timestamp_ntz``) in ``zone``."""
    utc_time = timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())
    return utc_time if zone == UTC else convert_timezone(lit(UTC), lit(zone), utc_time)


def ntz_to_utc_timestamp(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` interpreted as UTC to a ``timestamp``, with microsecond precision."""
    return timestamp_seconds((utc_time - _epoch_ntz()).cast("decimal(19,6)"))


def to_local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the calendar date of ``timestamp`` in ``zone``."""
    return to_local_time(timestamp, zone).cast("date")


def add_hours(local_time: Column, hours: int) -> Column:
    """Add whole wall-clock hours to ``local_time``."""
    return local_time + expr(f"INTERVAL {hours} HOURS")


def month_of(date: Column | str) -> Column:
    """Return the date's month, formatted as ``2026-05``."""
    return date_format(date, "yyyy-MM")


def week_of(date: Column | str) -> Column:
    """Return the Monday that starts the date's week, formatted as ``2026-05-25``."""
    return date_sub(date, weekday(date)).cast("string")


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
