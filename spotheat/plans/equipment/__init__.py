"""Equipment operation queries, based on the current record for each location-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import equipment
from spotheat.plans.common import current_hours
from spotheat.sources.inputs import Inputs


def action_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and cost of each period in which the equipment runs."""
    return cast_decimals_to_double(
        equipment.find_action_periods(current_hours(Inputs(spark, data_dir)))
    )


def cheapest_hours_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on the savings from shifting each day's load to its cheapest hours."""
    return cast_decimals_to_double(
        equipment.cheapest_hours_bound(current_hours(Inputs(spark, data_dir)))
    )


def cheapest_preheat_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest idle hour for preheating shortly before each heating period starts."""
    return cast_decimals_to_double(
        equipment.find_preheat_hours(current_hours(Inputs(spark, data_dir)))
    )


def county_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly greenhouse electricity demand per county, flagging each daily peak."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        equipment.county_load_curve(current_hours(inputs), inputs.locations)
    )


def fit_heating_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of daily heating energy on daily mean temperature for each location."""
    return equipment.regress_heating_on_temperature(
        current_hours(Inputs(spark, data_dir))
    )
