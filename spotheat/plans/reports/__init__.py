"""Report feeds, cards, charts and tables for every location in the latest successful run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import marts, reports
from spotheat.plans.common import get_latest_days, get_latest_hours, warn_if_no_data
from spotheat.sources.inputs import Inputs


def latest_hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly decisions in display order. Emit a ``DataWarning`` if the feed is empty."""
    inputs = Inputs(spark, data_dir)
    warn_if_no_data(inputs)
    return cast_decimals_to_double(
        reports.build_hourly_feed(get_latest_hours(inputs), inputs.locations)
    )


def daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hours, price, costs and demand band, by location name and date."""
    return cast_decimals_to_double(
        reports.daily_feed(
            marts.to_daily_mart(get_latest_days(Inputs(spark, data_dir)))
        )
    )


def location_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations available in the report, numbered in display order."""
    inputs = Inputs(spark, data_dir)
    return reports.location_options(get_latest_hours(inputs), inputs.locations)


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates available in the report, with the location count for each."""
    return reports.available_dates(get_latest_days(Inputs(spark, data_dir)))


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three headline KPIs per location-day. Emit a ``DataWarning`` if there is no data."""
    inputs = Inputs(spark, data_dir)
    warn_if_no_data(inputs)
    return cast_decimals_to_double(reports.build_kpi_cards(get_latest_days(inputs)))


def action_hours_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by daily action hours, with heating and ventilation unpivoted into separate rows."""
    return reports.action_hours_long(get_latest_days(Inputs(spark, data_dir)))


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price during action hours with the daily mean price."""
    return reports.build_price_comparison(get_latest_days(Inputs(spark, data_dir)))


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each location-day's always-on cost into rule-based cost and savings."""
    return cast_decimals_to_double(
        reports.cost_breakdown(get_latest_days(Inputs(spark, data_dir)))
    )


def savings_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by savings for each forecast date."""
    return cast_decimals_to_double(
        reports.savings_ranking(get_latest_days(Inputs(spark, data_dir)))
    )
