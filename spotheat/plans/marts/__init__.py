"""Queries that build the marts, in full or for the latest run only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs.transform import draft_marts, transform
from spotheat.jobs.upkeep import HISTORY_TABLES, create_tables
from spotheat.operators import audits, ledger, marts
from spotheat.plans.common import (
    get_latest_days,
    get_latest_staging,
    bootstrap_warehouse,
    warn_if_checks_failed,
)
from spotheat.sources.inputs import Inputs


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job over all staging history and return the daily mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*HISTORY_TABLES)
    transform(warehouse, inputs.location_list)
    return cast_decimals_to_double(warehouse.read(tables.DAILY))


def rebuild_marts_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily mart with a bucketed join to location names, as for a fleet too large to broadcast."""
    inputs = Inputs(spark, data_dir)
    warehouse = bootstrap_warehouse(inputs)
    transform(warehouse, inputs.location_list, broadcast_rows=0)
    return cast_decimals_to_double(warehouse.read(tables.DAILY))


def forecast_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact mart: every staged hour that has a price and a known location."""
    return cast_decimals_to_double(_build_mart(Inputs(spark, data_dir), tables.FACT))


def hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart (action, score and labels per usable hour) and add energy use."""
    return cast_decimals_to_double(
        marts.with_energy(_build_mart(Inputs(spark, data_dir), tables.HOURLY))
    )


def latest_forecast_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows of the latest successful run."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        marts.build_from_staging(get_latest_staging(inputs), inputs.locations)[
            tables.FACT
        ]
    )


def latest_hourly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly decisions of the latest successful run."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        marts.build_from_staging(get_latest_staging(inputs), inputs.locations)[
            tables.HOURLY
        ]
    )


def latest_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily action hours and rule-based savings per location for the latest successful run."""
    summary = marts.to_daily_mart(get_latest_days(Inputs(spark, data_dir)))
    return cast_decimals_to_double(summary).orderBy(
        "location_name", "forecast_date", "location_id"
    )


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run in staging and each of the three marts to show where rows are dropped."""
    inputs = Inputs(spark, data_dir)
    return audits.count_rows_by_step(inputs.staging, inputs.runs, inputs.locations)


def _build_mart(inputs: Inputs, mart: tables.Table) -> DataFrame:
    warehouse = inputs.working_copy(tables.STAGING, tables.LOCATIONS)
    warehouse.publish(*draft_marts(warehouse, targets=[mart]))
    return warehouse.read(mart)
