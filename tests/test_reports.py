"""Tests for report metrics and what-if scenarios against manually calculated results."""

from __future__ import annotations

import pytest

from spotheat import Rules
from spotheat.errors import DataWarning
from spotheat.functions import labels
from spotheat.operators import marts, reports, scenarios
from spotheat.plans.marts import latest_daily_summary
from spotheat.plans.reports import dashboard_kpi_cards, latest_hourly_feed
from spotheat.sources.sites import build_demo_plans
from spotheat.tables import LOCATIONS, RUNS, SCENARIO_PLANS, STAGING
from tests.rows import day, create_df, hour, listed, location, run, values, write_inputs

COLD, MILD = 0, 15
DAY_CASES = {
    "dearer": [(COLD, 42.05), (MILD, 10)],
    "equal": [(COLD, 10), (MILD, 10)],
    "idle": [(MILD, 10)],
    "just below zero": [(COLD, -0.04), (MILD, 10)],
}


@pytest.fixture
def days(spark):
    rows = [
        hour(h, *measures, location_id=key)
        for key, hours in DAY_CASES.items()
        for h, measures in enumerate(hours)
    ]
    same_name_locations = [location(key, location_name="Same") for key in DAY_CASES]
    return marts.location_days(
        create_df(STAGING, rows), create_df(LOCATIONS, same_name_locations)
    )


def test_action_price_is_formatted_with_four_decimals_and_no_negative_zero(days):
    assert values(
        reports.build_kpi_cards(days),
        "location_id",
        "needs_action",
        "action_price_text",
    ) == [
        ("dearer", True, "0.0421 €/kWh"),
        ("equal", True, "0.0100 €/kWh"),
        ("idle", False, labels.NO_DEMAND),
        ("just below zero", True, "0.0000 €/kWh"),
    ]


def test_price_comparison_ranks_higher_price_first_and_prefers_action_hours_on_ties(
    days,
):
    comparison_df = reports.build_price_comparison(days)
    assert comparison_df.count() == 7
    assert values(comparison_df.filter("position = 1"), "location_id", "kind") == [
        ("dearer", labels.ACTION_HOURS_PRICE),
        ("equal", labels.ACTION_HOURS_PRICE),
        ("idle", labels.DAY_MEAN_PRICE),
        ("just below zero", labels.DAY_MEAN_PRICE),
    ]


def test_selection_filters_by_location_and_date(days):
    assert reports.filter_by_selection(days).count() == 4
    assert values(
        reports.filter_by_selection(days, {"idle", "unknown"}, day(0)), "location_id"
    ) == ["idle"]
    assert reports.filter_by_selection(days, []).isEmpty()
    assert reports.filter_by_selection(days, date=day(1)).isEmpty()


def test_feeds_are_sorted(spark, cluster_like, data_root):
    data_dir = str(data_root / "sf0.01")
    hourly = listed(
        latest_hourly_feed(spark, data_dir), "display_order", "forecast_time"
    )
    assert hourly == sorted(hourly, key=lambda row: (row[0] is None, row))
    daily = listed(
        latest_daily_summary(spark, data_dir), "location_name", "forecast_date"
    )
    assert daily == sorted(daily)


@pytest.mark.parametrize("query", [latest_hourly_feed, dashboard_kpi_cards])
def test_warns_when_no_usable_hours_exist(spark, tmp_path, query):
    staging_rows = [hour(price=None), hour(location_id="unknown")]
    write_inputs(
        tmp_path, {RUNS: [run()], STAGING: staging_rows, LOCATIONS: [location()]}
    )
    with pytest.warns(DataWarning, match="no usable hours"):
        assert query(spark, str(tmp_path)).isEmpty()


def build_scenario_days(plans_df, rules=Rules(), **options):
    location_ids = values(plans_df, "location_id")
    hours_df = marts.filter_usable_hours(
        create_df(
            STAGING,
            [hour(h, location_id=key) for key in location_ids for h in range(24)],
        )
    )
    overlaid_df = scenarios.overlay(hours_df, plans_df, rules=rules, **options)
    return scenarios.scenario_days(
        overlaid_df, create_df(LOCATIONS, list(map(location, location_ids))), rules
    )


def test_demo_scenario_metrics_with_default_tariff(spark):
    columns = [
        "heating_hours",
        "ventilation_hours",
        "avg_price_eur_mwh",
        "rule_based_cost_eur",
        "savings_eur",
    ]
    assert values(
        build_scenario_days(build_demo_plans(spark)), "location_id", *columns
    ) == [
        ("kohtla-jarve", 8, 3, 63.29, 2.96, 4.64),
        ("kuressaare", 2, 4, 55.29, 1.85, 4.79),
        ("parnu", 0, 7, 57.29, 2.05, 4.83),
        ("tallinn", 5, 4, 59.29, 2.06, 5.06),
        ("tartu", 7, 0, 61.29, 1.50, 5.86),
    ]


def test_schedule_tolerates_duplicate_and_invalid_hours_with_custom_limits_and_tariff(
    spark,
):
    rules = Rules(low_limit_c=25, high_limit_c=30)
    plan = {
        "location_id": "a",
        "heating_at": [0, 1, 1, None, 99],
        "ventilation_at": [1, 2, 3, 4],
    }
    daily_df = build_scenario_days(
        create_df(SCENARIO_PLANS, [plan]), rules, tariff=[(0, 200)]
    )
    columns = ["heating_hours", "ventilation_hours", "rule_based_cost_eur"]
    assert values(daily_df, *columns) == [(2, 3, 5)]
