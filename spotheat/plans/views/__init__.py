"""Queries that reproduce each logged dashboard view from the user's selected locations and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs.report import publish_pages, read_published_headers
from spotheat.jobs.transform import draft_marts
from spotheat.jobs.upkeep import HISTORY_TABLES
from spotheat.operators import views
from spotheat.operators.locations import filter_known
from spotheat.operators.reports import get_available_locations
from spotheat.plans.common import get_latest_days, get_latest_hours
from spotheat.sources.inputs import Inputs


def view_default_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's preferred locations in the latest run, falling back to the first five available."""
    inputs = Inputs(spark, data_dir)
    available_locations = get_available_locations(
        get_latest_hours(inputs), inputs.locations
    )
    return views.get_default_locations(inputs.dashboard_views, available_locations)


def view_available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates available to each view, flagging the initially selected date."""
    inputs = Inputs(spark, data_dir)
    return views.available_dates(inputs.dashboard_views, get_latest_days(inputs))


def view_headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each view's three formatted headline cards: hours, price and cost for one location-day."""
    inputs = Inputs(spark, data_dir)
    return views.build_headline_cards(inputs.dashboard_views, get_latest_days(inputs))


def view_daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each view's comparison panel: its locations on the displayed date, ranked by action hours."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        views.build_daily_comparison(inputs.dashboard_views, get_latest_days(inputs))
    )


def view_temperature_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each view's chart data: outside and inside temperatures for one location-day, with both limits."""
    inputs = Inputs(spark, data_dir)
    hours = filter_known(get_latest_hours(inputs), inputs.locations)
    return cast_decimals_to_double(
        views.build_temperature_detail(inputs.dashboard_views, hours)
    )


def view_as_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's headline metrics from the latest run as of the time the view was opened."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        views.get_metrics_as_of_open(
            inputs.dashboard_views, inputs.staging, inputs.runs, inputs.locations
        )
    )
