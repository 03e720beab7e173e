"""Test cases for the data quality checks: each should pass on clean data and fail on the defect it targets."""

from __future__ import annotations

from dataclasses import replace

import pytest
from spotheat.tables import DAILY, FACT, HOURLY, LOCATIONS, RUNS, STAGING
from tests.rows import hour, location, run, values

TABLES = {
    "locations": LOCATIONS,
    "staging": STAGING,
    "fact": FACT,
    "hourly": HOURLY,
    "daily": DAILY,
}

FAULT_CASES = [
    ("staging", [hour(5)], {}),
    (
        "locations",
        [location(is_active=False), location("b", is_active=None)],
        {"dim_location_has_active_rows": 1},
    ),
    (
        "locations",
        [
            *(location(latitude=value) for value in (56.9999, 57, None)),
            location(latitude=0, is_active=False),
        ],
        {"active_locations_have_coordinates": 2},
    ),
    (
        "locations",
        [location("a"), location("A"), location("b")],
        {"latest_run_has_active_locations": 2},
    ),
    (
        "staging",
        [],
        {
            "weather_raw_has_rows": 1,
            "latest_run_has_active_locations": 1,
            "forecast_time_not_stale": 1,
            "price_coverage_exists": 1,
        },
    ),
    ("staging", [hour(5), hour(None)], {"forecast_time_not_null": 1}),
    ("staging", [hour(3), hour(4)], {"forecast_time_not_stale": 1}),
    ("staging", [hour(5)] * 3 + [hour(6)], {"unique_location_time_per_run": 1}),
    (
        "staging",
        [hour(5, -50.01), hour(6, 50), hour(7, 50.01), hour(8, None)],
        {"temperature_reasonable": 3},
    ),
    ("staging", [hour(5, price=None)], {"price_coverage_exists": 1}),
    ("fact", [hour(5), hour(6, price=None)], {"mart_price_not_null": 1}),
    (
        "hourly",
        [{"combined_score": score} for score in (-1, 0, 100, 101, None)],
        {"combined_score_range": 2},
    ),
    (
        "hourly",
        [
            {"action_needed": "heating", "suitability_label": label}
            for label in ("Ventilatsioon vajalik", None)
        ],
        {"action_and_label_consistent": 1},
    ),
    ("hourly", [], {"mart_hourly_score_has_rows": 1}),
    ("daily", [], {"mart_daily_summary_has_rows": 1}),
]


def test_fault_cases_cover_all_fourteen_checks():
    assert (
        len({check_name for _, _, failures in FAULT_CASES for check_name in failures})
        == 14
    )
