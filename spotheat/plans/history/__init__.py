"""Cross-run queries: the deduplicated history, its aggregates and forecast revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.money import cast_decimals_to_double
from spotheat.operators import history
from spotheat.plans.common import current_days
from spotheat.sources.inputs import Inputs
from spotheat.tables import CURRENT_SERIES


def current_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping runs into one series per location and store it partitioned by month."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    warehouse.publish(
        warehouse.replace(
            CURRENT_SERIES, history.get_current_series(inputs.staging, inputs.runs)
        )
    )
    return cast_decimals_to_double(warehouse.read(CURRENT_SERIES))


def savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy, cost and savings by county and month with subtotals, counting each hour once."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        history.savings_rollup(current_days(inputs), inputs.locations)
    )


def rolling_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and savings trends per location: daily change, seven-day rolling mean and running total."""
    return cast_decimals_to_double(
        history.compute_demand_trend(current_days(Inputs(spark, data_dir)))
    )


def latest_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly differences between the latest successful run and the previous one."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        history.latest_run_changes(inputs.staging, inputs.runs)
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between earlier and final forecasts, and how often the action changes, by lead time."""
    inputs = Inputs(spark, data_dir)
    return history.compute_drift_by_lead(
        history.get_forecast_revisions(inputs.staging, inputs.runs)
    )


def day_ahead_plan_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day-ahead plan with the final forecast: missed hours, unnecessary hours and cost."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        history.compare_plan_to_final(inputs.staging, inputs.runs)
    )
