"""Tests for the data shuffled when aggregating hourly rows by day."""

from __future__ import annotations
from unittest.mock import Mock

import pytest

from spotheat.jobs.transform import draft_marts
from spotheat.tables import DAILY, LOCATIONS, STAGING
from tests.physical import count_shuffled_rows
from tests.rows import hour, location, publish_tables, values


def test_daily_aggregation_does_not_shuffle_location_names(warehouse, monkeypatch):
    monkeypatch.setattr("spotheat.sources.gathering.COMPRESSED_FROM_BYTES", 0)
    hourly_rows = [hour(time, location_id=key) for key in "abc" for time in (1, 2)]
    publish_tables(
        warehouse, {LOCATIONS: [location("a"), location("b")], STAGING: hourly_rows}
    )
    on_write_spy = Mock(side_effect=lambda table, df: df)
    warehouse.publish(*draft_marts(warehouse, targets=[DAILY], on_write=on_write_spy))
    assert (
        count_shuffled_rows(
            dict(call.args for call in on_write_spy.call_args_list)[DAILY],
            "location_name",
        )
        == 0
    )
    assert values(warehouse.read(DAILY), "location_name", "forecast_hours") == [
        ("A", 2),
        ("B", 2),
    ]
