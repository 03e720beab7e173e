"""Queries that run a streaming job over the inputs and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.jobs.locations import sync_locations
from spotheat.plans.common import reopen_warehouse, bootstrap_warehouse, with_totals
from spotheat.sources.inputs import Inputs
from spotheat.sources.warehouse import BUCKETS_SETTING
from spotheat.streaming import alerts, costs, health, marts, switching


def _get_bucket_count(spark: SparkSession) -> int:
    """Return the session's bucket count for jobs that rewrite per-location state, defaulting to 4."""
    return int(spark.conf.get(BUCKETS_SETTING, "4"))
