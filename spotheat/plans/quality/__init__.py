"""Queries that detect and diagnose data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs.transform import draft_marts, get_latest_run_ids
from spotheat.jobs.upkeep import HISTORY_TABLES
from spotheat.operators import audits, reports
from spotheat.plans.common import get_latest_staging, warn_if_checks_failed
from spotheat.sources.inputs import Inputs


def quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the staging checks for every run in the ledger to show when quality degraded."""
    inputs = Inputs(spark, data_dir)
    return audits.quality_by_run(inputs.staging, inputs.runs, inputs.locations)


def missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active locations missing from the latest run and when each was last loaded."""
    inputs = Inputs(spark, data_dir)
    return audits.missing_locations(inputs.staging, inputs.runs, inputs.locations)


def forecast_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each run's hourly series, measured in elapsed time rather than local clock time."""
    return audits.find_hour_gaps(Inputs(spark, data_dir).staging)


def peer_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that pass the range check but are outliers relative to other locations at that hour."""
    return cast_decimals_to_double(
        audits.find_peer_outliers(Inputs(spark, data_dir).staging)
    )
