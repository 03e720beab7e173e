"""Location queries: the dimension, its change history and spatial proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs import locations as location_jobs
from spotheat.operators import audits, reports
from spotheat.operators.adjacency import find_adjacent_groups
from spotheat.operators.locations import (
    filter_active,
    covered,
    preview_sync_changes,
    find_uncovered,
)
from spotheat.operators.nearest import find_nearest_locations
from spotheat.plans.common import get_latest_staging
from spotheat.sources.inputs import Inputs


def sync_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the dimension with the master list (upsert, deactivate, fill in missing data) and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(tables.LOCATIONS)
    return cast_decimals_to_double(
        location_jobs.sync_locations(warehouse, inputs.location_list)
    )


def location_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the location sync, including the staging history that each change would affect."""
    inputs = Inputs(spark, data_dir)
    return preview_sync_changes(inputs.locations, inputs.location_list, inputs.staging)


def active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active locations, numbered in display and load order."""
    return cast_decimals_to_double(
        reports.active_locations(Inputs(spark, data_dir).locations)
    )


def location_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use staging to reconstruct the names and coordinates that were overwritten in the dimension."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        audits.build_attribute_history(inputs.staging, inputs.runs)
    )


def nearest_covered_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active location missing from the latest run, find the nearest one with a forecast as a fallback."""
    inputs = Inputs(spark, data_dir)
    latest_staging = get_latest_staging(inputs)
    return find_nearest_locations(
        find_uncovered(filter_active(inputs.locations), latest_staging),
        covered(inputs.locations, latest_staging),
    )


def group_adjacent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active locations that are close enough to share one forecast request."""
    return find_adjacent_groups(filter_active(Inputs(spark, data_dir).location_list))
