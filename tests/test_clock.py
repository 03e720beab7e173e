"""Tests for conversions between local time and UTC across both DST transitions."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, explode

from spotheat.functions import clock
from spotheat.tables import RUNS, STAGING
from tests.rows import create_df, hour, run, values

DST_TRANSITION_DAYS = [
    dt.datetime(2026, 3, 8),
    dt.datetime(2026, 3, 29),
    dt.datetime(2026, 10, 25),
    dt.datetime(2026, 11, 1),
]
SAMPLE_TIMESTAMPS = [
    midnight + dt.timedelta(minutes=30 * step)
    for midnight in DST_TRANSITION_DAYS
    for step in range(-4, 60)
]


def seconds(local_time: dt.datetime, zone: str) -> int:
    return int(local_time.replace(tzinfo=ZoneInfo(zone)).timestamp())


@pytest.mark.parametrize("zone", ["Europe/Tallinn", "America/New_York", "UTC"])
def test_nonexistent_and_ambiguous_times_use_pre_transition_offset(spark, zone):
    staging_df = create_df(
        STAGING, [hour(local_time) for local_time in SAMPLE_TIMESTAMPS]
    )
    converted_df = staging_df.select(
        "forecast_time", clock.local_to_epoch_seconds(col("forecast_time"), zone)
    )
    assert values(converted_df) == [
        (local_time, seconds(local_time, zone)) for local_time in SAMPLE_TIMESTAMPS
    ]


@pytest.mark.parametrize("zone", ["Europe/Tallinn", "America/New_York", "UTC"])
def test_epoch_to_local_times_inverts_local_to_epoch_conversion(spark, zone):
    epochs_df = spark.range(
        seconds(SAMPLE_TIMESTAMPS[0], zone),
        seconds(SAMPLE_TIMESTAMPS[-1], zone) + 1,
        1800,
    )
    actual = values(
        epochs_df.select(explode(clock.epoch_to_local_times(col("id"), zone)), "id")
    )
    num_steps = (SAMPLE_TIMESTAMPS[-1] - SAMPLE_TIMESTAMPS[0]) // dt.timedelta(
        minutes=30
    ) + 1
    local_times = [
        SAMPLE_TIMESTAMPS[0] + dt.timedelta(minutes=30 * step)
        for step in range(num_steps)
    ]
    assert actual == [
        (local_time, seconds(local_time, zone)) for local_time in local_times
    ]


def test_utc_timestamp_round_trips_through_ntz(spark):
    timestamp = dt.datetime(2026, 3, 8, 2, 30, 0, 123456, dt.UTC)
    ntz_col = clock.to_local_time("fetched_at")
    converted_df = create_df(RUNS, [run(fetched_at=timestamp)]).select(
        ntz_col, clock.ntz_to_utc_timestamp(ntz_col)
    )
    assert values(converted_df) == [(timestamp.replace(tzinfo=None), timestamp)]


def test_week_and_month_labels_use_local_date(spark):
    late_sunday_df = create_df(
        RUNS, [run(fetched_at=dt.datetime(2026, 5, 31, 22, tzinfo=dt.UTC))]
    )
    date_cols = [
        clock.to_local_date("fetched_at", zone) for zone in ("UTC", "Europe/Tallinn")
    ]
    labels_df = late_sunday_df.select(
        *map(clock.week_of, date_cols), *map(clock.month_of, date_cols)
    )
    assert values(labels_df) == [("2026-05-25", "2026-06-01", "2026-05", "2026-06")]
