"""Tests that duplicate key detection avoids counting every key."""

from __future__ import annotations

import datetime as dt
from unittest.mock import Mock

from spotheat.operators import constraints
from spotheat.tables import INCOMING_CORRECTIONS, HOUR_KEY
from tests.rows import create_df, hour, values


def test_counts_keys_only_for_days_with_possible_duplicates(spark, monkeypatch):
    unique_rows = [hour(time) for time in range(48)]
    duplicate_rows = [hour(3, location_id="b")] * 2
    null_time_rows = [hour(location_id="c") | {"forecast_time": None}] * 2
    full_hour_row = hour(3, location_id="d")
    half_hour_row = full_hour_row | {
        "forecast_time": full_hour_row["forecast_time"] + dt.timedelta(minutes=30)
    }
    df = create_df(
        INCOMING_CORRECTIONS,
        [
            row | {"load_seq": 1}
            for row in (
                *unique_rows,
                *duplicate_rows,
                *null_time_rows,
                full_hour_row,
                half_hour_row,
            )
        ],
    )
    key_counts_spy = Mock(wraps=constraints.key_counts)
    monkeypatch.setattr(constraints, "key_counts", key_counts_spy)
    assert values(
        constraints.find_duplicate_keys(df, HOUR_KEY), "location_id", "row_count"
    ) == [("b", 2), ("c", 2)]
    assert key_counts_spy.call_args.args[0].count() == 6
