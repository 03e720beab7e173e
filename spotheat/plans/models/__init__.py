"""Queries that return estimates using sketches, sampling, clustering and trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import climate, estimates, history, learning
from spotheat.plans.common import current_days, get_latest_staging
from spotheat.sources.inputs import Inputs


def approx_savings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily savings across the fleet, per month and overall."""
    return cast_decimals_to_double(
        estimates.estimate_savings_quantiles(current_days(Inputs(spark, data_dir)))
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations and location-hours across overlapping runs."""
    return estimates.estimate_distinct_coverage(Inputs(spark, data_dir).staging)


def sampled_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's fleet-wide rule-based cost and its standard error from a 10% sample."""
    return cast_decimals_to_double(
        estimates.estimate_cost_from_sample(Inputs(spark, data_dir).staging)
    )


def cluster_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest run's locations into four climate zones by temperature level and variation."""
    return climate.assign_climate_zones(
        climate.compute_climate_features(get_latest_staging(Inputs(spark, data_dir)))
    )


def learn_forecast_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the last week's early forecasts for the bias learned from prior forecasts."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        learning.correct_forecasts(
            history.get_forecast_revisions(inputs.staging, inputs.runs)
        )
    )


def learn_action_flip_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the last week's early forecasts, predict the probability that the final forecast changes the action."""
    inputs = Inputs(spark, data_dir)
    return learning.predict_flip_risks(
        history.get_forecast_revisions(inputs.staging, inputs.runs)
    )


def learn_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spot price for every forecast hour, including hours with no price in any run."""
    inputs = Inputs(spark, data_dir)
    return learning.estimate_prices(inputs.staging, inputs.runs)
