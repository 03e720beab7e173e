"""Queries on spot price coverage and alignment with forecast hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import audits, prices
from spotheat.operators.responses import price_points
from spotheat.sources.inputs import Inputs


def price_alignment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost impact of misinterpreting forecast times as UTC."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        prices.compute_alignment_impact(
            inputs.staging, price_points(inputs.price_responses)
        )
    )


def quarter_hour_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pricing each day's action hours at the on-the-hour price and at the hourly mean price."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        prices.compute_quarter_hour_impact(
            inputs.staging, price_points(inputs.price_responses)
        )
    )


def backfill_late_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unpriced staged hours to late-arriving prices from subsequent runs and report the delay."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(prices.find_late_prices(inputs.staging, inputs.runs))


def price_coverage_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price coverage by load hour and lead days, to help choose the load schedule and horizon."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_price_coverage(inputs.staging, inputs.runs)
