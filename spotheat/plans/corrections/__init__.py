"""Queries that validate a correction batch of re-fetched hours and assess its impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs.upkeep import HISTORY_TABLES
from spotheat.operators import constraints, marts, staging
from spotheat.sources.inputs import Inputs


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batch's violations of each not-null, key and foreign-key constraint before any write."""
    inputs = Inputs(spark, data_dir)
    return constraints.count_batch_violations(
        inputs.corrections, inputs.staging, inputs.runs, inputs.locations
    )


def duplicate_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that appending the batch would duplicate, and flag those with conflicting values."""
    inputs = Inputs(spark, data_dir)
    return staging.find_colliding_keys(inputs.staging, inputs.corrections)
