"""Queries that trace a load from its requests to its staging rows and run ledger entry."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType

from spotheat import tables
from spotheat.functions.money import cast_decimals_to_double
from spotheat.functions.parsing import parse_decimal
from spotheat.jobs.loads import Load, run_events
from spotheat.jobs.locations import sync_locations
from spotheat.jobs.upkeep import HISTORY_TABLES
from spotheat.operators import ledger, responses
from spotheat.operators.ingest import (
    compute_fetch_outcomes,
    has_valid_horizon,
    get_priced_runs,
    get_request_outcomes,
    get_request_progress,
)
from spotheat.operators.locations import filter_active
from spotheat.operators.responses import REQUEST_KEY
from spotheat.plans.common import reopen_warehouse, bootstrap_warehouse, with_totals
from spotheat.sources.inputs import Inputs
from spotheat.sources.services import RecordedResponses, Services
from spotheat.sources.warehouse import Warehouse

_RECORDED_SERVICES = Services(
    "recorded://forecasts", "recorded://prices", retry_pause_seconds=0
)


def resolve_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective response for each forecast request and whether the request is retryable."""
    return responses.resolve_attempts(Inputs(spark, data_dir).forecast_responses)


def _get_run_states(warehouse: Warehouse) -> DataFrame:
    runs = warehouse.read(tables.TRACKED_RUNS)
    aggregates = {"staged_rows": (warehouse.read(tables.STAGING), count("*"))}
    states = with_totals(runs.select("run_id", "owner", "status"), aggregates)
    return states.withColumn(
        "is_latest", ledger.belongs_to_run(ledger.get_latest_run(runs)).eqNullSafe(True)
    )
