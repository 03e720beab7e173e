"""Tests for the control rule and daily metric calculations."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotheat import Rules
from spotheat.functions import labels
from spotheat.operators import marts
from spotheat.tables import DAILY, FACT, HOURLY, LOCATIONS, STAGING
from tests.rows import TODAY, at_hour, create_df, hour, location, values

# Covers boundary values at both thresholds, a negative price, and a null-price hour that must be excluded.
ONE_DAY_MEASURES = [
    (6.99, 100.9),
    (7, 50),
    (23, -20),
    (23.01, 80),
    (-3.5, 40),
    (15, 10.2),
    (30, None),
]


def create_one_day_df():
    return create_df(
        STAGING,
        [hour(index, *measures) for index, measures in enumerate(ONE_DAY_MEASURES)],
    )


@pytest.fixture
def locations(spark):
    return create_df(LOCATIONS, [location("a", is_active=False)])


def test_daily_summary_computes_savings_from_rounded_costs(locations):
    expected = [
        (
            "r1",
            "a",
            "A",
            TODAY,
            6,
            11.92,
            23.01,
            2,
            1,
            43.52,
            1.10,
            1.31,
            0.21,
            labels.LOW_DEMAND,
        )
    ]
    assert values(marts.build_daily_summary(create_one_day_df(), locations)) == expected
    assert (
        values(marts.build_from_staging(create_one_day_df(), locations)[DAILY])
        == expected
    )


def test_temperatures_exactly_at_thresholds_need_no_action(locations):
    scores_df = marts.with_energy(
        marts.build_from_staging(create_one_day_df(), locations)[HOURLY]
    )
    columns = [
        "forecast_hour",
        "estimated_inside_temp_c",
        "action_needed",
        "combined_score",
        "rule_based_energy_kwh",
    ]
    assert values(scores_df, *columns, "price_eur_kwh")[:4] == [
        (0, 11.99, "heating", 40, 5, 0.1009),
        (1, 12, "none", 100, 0, 0.05),
        (2, 28, "none", 100, 0, -0.02),
        (3, 28.01, "ventilation", 40, 5, 0.08),
    ]


def test_demand_bands_start_at_six_and_twelve_hours(locations):
    heating_hours = [5, 6, 11, 12]
    staging_df = create_df(
        STAGING,
        [
            hour(24 * day + h, 0)
            for day, count in enumerate(heating_hours)
            for h in range(count)
        ],
    )
    assert values(
        marts.build_daily_summary(staging_df, locations),
        "heating_hours",
        "weather_risk_level",
    ) == [
        (5, labels.LOW_DEMAND),
        (6, labels.MODERATE_DEMAND),
        (11, labels.MODERATE_DEMAND),
        (12, labels.HIGH_DEMAND),
    ]


def test_negative_price_yields_negative_savings(locations):
    summary_df = marts.build_daily_summary(
        create_df(STAGING, [hour(price=-20)]), locations
    )
    assert values(summary_df, "rule_based_cost_eur", "estimated_savings_eur") == [
        (0, -0.1)
    ]


def test_unscorable_rows_are_reported_with_reasons(locations):
    staging_rows = [
        hour(0),
        hour(1, None),
        hour(2, None, location_id="A"),
        hour(3, None, None, location_id="A"),
    ]
    joined_df = marts.join_hours_to_locations(
        create_df(STAGING, staging_rows), locations
    )
    mart_dfs = marts.build_from_located_hours(joined_df)
    assert values(mart_dfs[FACT], "forecast_time") == [at_hour(0), at_hour(1)]
    assert values(mart_dfs[HOURLY], "forecast_time") == [at_hour(0)]
    assert values(
        marts.find_unscorable_hours(joined_df), "forecast_time", "reasons"
    ) == [
        (at_hour(1), "null_temperature"),
        (at_hour(2), "unknown_location,null_temperature"),
    ]


def test_custom_rules_change_action_reason_and_cost(locations):
    rules = Rules(heat_gain_c=0, low_limit_c=16, equipment_kw=20)
    mart_dfs = marts.build_from_staging(
        create_df(STAGING, [hour(temperature=15, price=100)]), locations, rules
    )
    assert values(mart_dfs[HOURLY], "main_reason") == [
        "Hinnanguline sisetemperatuur alla 16°C"
    ]
    assert values(mart_dfs[DAILY], "rule_based_cost_eur") == [2]


def test_rules_reject_low_limit_above_high_limit():
    with pytest.raises(ValueError, match="low_limit_c"):
        Rules(low_limit_c=30)


def test_mean_just_under_half_cent_rounds_down_in_large_group(spark):
    hours_df = spark.range(20_001).selectExpr(
        "'a' AS location_id",
        "10.00 AS temperature_c",
        "if(id < 10000, 0.01, 0.00) AS price_eur_mwh",
    )
    assert values(
        marts.aggregate_daily_metrics(hours_df, ["location_id"]), "avg_price_eur_mwh"
    ) == [0]


MEASURES = st.tuples(st.decimals(-60, 60, places=2), st.decimals(-500, 4000, places=2))


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.lists(MEASURES, min_size=1, max_size=24), min_size=5, max_size=20))
def test_daily_metrics_match_python_decimal_arithmetic(spark, days):
    def round_half_up(amount):
        return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def compute_expected_metrics(hours):
        continuous_cost = round_half_up(sum(price for _, price in hours) / 200)
        rule_cost = round_half_up(
            sum(price for temperature, price in hours if not 7 <= temperature <= 23)
            / Decimal(200)
        )
        avg_temp = round_half_up(
            sum(temperature for temperature, _ in hours) / len(hours)
        )
        return (
            float(avg_temp),
            float(rule_cost),
            float(continuous_cost),
            float(continuous_cost - rule_cost),
        )

    rows = [
        hour(24 * day + h, *measures)
        for day, hours in enumerate(days)
        for h, measures in enumerate(hours)
    ]
    metrics_df = marts.aggregate_daily_metrics(
        marts.filter_usable_hours(create_df(STAGING, rows)), ["forecast_date"]
    )
    columns = [
        "avg_temp_c",
        "rule_based_cost_eur",
        "continuous_cost_eur",
        "savings_eur",
    ]
    assert values(metrics_df, *columns) == sorted(map(compute_expected_metrics, days))
