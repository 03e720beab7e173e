"""What-if queries for a fixed schedule, a time-of-use tariff and alternative temperature limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import marts, reports, scenarios
from spotheat.operators.locations import filter_known
from spotheat.plans.common import current_hours, get_latest_hours
from spotheat.sources.inputs import Inputs


def scenario_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each location's scenario schedule and the tariff to the latest run's hourly rows."""
    inputs = Inputs(spark, data_dir)
    hours = scenarios.overlay(
        filter_known(get_latest_hours(inputs), inputs.locations), inputs.scenario_plans
    )
    return cast_decimals_to_double(
        marts.with_decision(hours).select(
            "location_id",
            "forecast_time",
            "temperature_c",
            "estimated_inside_temp_c",
            "price_eur_mwh",
            "action_needed",
            "combined_score",
            "suitability_label",
            "main_reason",
        )
    )


def scenario_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feed under the scenario schedule and tariff."""
    inputs = Inputs(spark, data_dir)
    hours = scenarios.overlay(get_latest_hours(inputs), inputs.scenario_plans)
    days = marts.to_daily_mart(scenarios.scenario_days(hours, inputs.locations))
    return cast_decimals_to_double(days.select(reports.DAILY_FEED_COLUMNS))


def tariff_versus_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of action hours at tariff and spot prices, per location and month."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        scenarios.tariff_versus_spot(current_hours(inputs), inputs.scenario_plans)
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of fleet action hours and costs to the assumed heat gain and temperature limits."""
    return cast_decimals_to_double(
        scenarios.threshold_sensitivity(current_hours(Inputs(spark, data_dir)))
    )
