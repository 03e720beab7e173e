"""Helpers and base DataFrames shared by the queries."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from spotheat.errors import DataWarning
from spotheat.jobs.checks import CheckReport
from spotheat.jobs.upkeep import HISTORY_TABLES, import_tables
from spotheat.operators import history, ledger, marts
from spotheat.operators.locations import filter_known
from spotheat.sources.inputs import Inputs
from spotheat.sources.warehouse import Warehouse


def bootstrap_warehouse(inputs: Inputs) -> Warehouse:
    """Create a warehouse and import the existing run ledger, staging table and location dimension."""
    warehouse = inputs.working_copy()
    import_tables(
        warehouse, {table: inputs.read_checked(table) for table in HISTORY_TABLES}
    )
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from storage, as a separate process would."""
    return Warehouse(warehouse.spark, warehouse.folder.root)


def with_totals(
    runs: DataFrame, aggregates: Mapping[str, tuple[DataFrame, Column]]
) -> DataFrame:
    """Add the named per-run aggregates from other tables, defaulting to 0 for runs with no rows."""
    for name, (df, agg_expr) in aggregates.items():
        runs = runs.join(
            df.groupBy("run_id").agg(agg_expr.alias(name)), "run_id", "left"
        )
    return runs.fillna(0, list(aggregates))


def get_latest_staging(inputs: Inputs) -> DataFrame:
    """Return the staging rows of the latest successful run."""
    return ledger.filter_to_latest_run(inputs.staging, inputs.runs)


def get_latest_hours(inputs: Inputs) -> DataFrame:
    """Return the latest successful run's hourly rows that have both a price and a temperature."""
    return marts.filter_usable_hours(get_latest_staging(inputs))


def get_latest_days(inputs: Inputs) -> DataFrame:
    """Return the latest successful run's daily metrics per known location."""
    return marts.location_days(get_latest_staging(inputs), inputs.locations)


def current_hours(inputs: Inputs) -> DataFrame:
    """Return one row per location-hour, from the latest successful run that contains it."""
    return history.get_current_hours(inputs.staging, inputs.runs)


def current_days(inputs: Inputs) -> DataFrame:
    """Return daily metrics aggregated from the current hourly rows."""
    return history.get_current_days(inputs.staging, inputs.runs)


def warn_if_no_data(inputs: Inputs) -> None:
    """Warn when a report is empty because data is missing, rather than because no action is needed."""
    if filter_known(get_latest_hours(inputs), inputs.locations).isEmpty():
        warnings.warn(
            "The latest successful run has no usable hours.", DataWarning, stacklevel=3
        )


def warn_if_checks_failed(report: CheckReport) -> None:
    """Emit a ``DataWarning`` with the count and names of any failed checks."""
    if report.failed:
        warnings.warn(report.summary, DataWarning, stacklevel=3)
