"""Incremental refresh of marts and data quality checks as the ledger records successful runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spotheat import tables
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.jobs.checks import draft_checks
from spotheat.jobs.loads import refresh_ledger, record, merge_ledger_entries
from spotheat.jobs.transform import define_latest_views, draft_marts
from spotheat.operators import ledger
from spotheat.operators.scaling import checkpoint
from spotheat.sources.run_log import RunLog
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.streaming.runner import publish_batches

_PASSES = "loads passes"


def stream_mart_builds(
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], dt.datetime | None] = lambda: None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Build each run's marts once, when the warehouse's own status events report it as successful.

    The stream starts from the imported run states and needs no input folder, because load jobs in any process
    emit the events themselves. A load completes a run only after storing its hourly rows, so partial runs are
    never built. Marts, checks and the ``BUILT_RUNS`` entry are committed atomically. Each stream start gets a new
    pass number, recorded in that entry. ``clock`` supplies the time for the checks, defaulting to the ledger's.
    """
    warehouse.refresh()
    record(warehouse)
    pass_number = max(warehouse.progress(_PASSES), 0) + 1
    warehouse.publish(progress={_PASSES: pass_number})

    def process_batch(events_df: DataFrame) -> list[Draft]:
        reported_run_ids = get_partition_labels(
            tables.STAGING, ledger.get_successful_runs(events_df)
        )
        if not reported_run_ids:
            return []
        # The ledger is the source of truth: an event may be overridden by another or predate a reset.
        successful_df = ledger.get_successful_runs(refresh_ledger(warehouse)).filter(
            col("run_id").isin(reported_run_ids)
        )
        unbuilt_df = checkpoint(
            ledger.unknown(successful_df, warehouse.read(tables.BUILT_RUNS)).select(
                "run_id"
            )
        )
        if not (run_ids := get_partition_labels(tables.STAGING, unbuilt_df)):
            return []
        drafts = draft_marts(warehouse, run_ids, rules=rules)
        built_runs_draft = warehouse.append(
            tables.BUILT_RUNS, unbuilt_df.withColumn("built_in", lit(pass_number))
        )
        return [
            *drafts,
            built_runs_draft,
            draft_checks(warehouse.preview(*drafts), clock(), rules),
        ]

    define_latest_views(warehouse)
    return publish_batches(
        warehouse, "loads", RunLog(warehouse).stream(), process_batch, every
    )


def follow_ledger(
    warehouse: Warehouse,
    ledger_entries: DataFrame,
    every: str | None = None,
    clock: Callable[[], dt.datetime | None] = lambda: None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Build the marts for each successful run in a stream of entries from another ledger.

    A successful run's staging data is complete, so partial runs are never built. Batch cost scales with
    the new runs rather than the full history. Entries are merged into the warehouse's ledger, which
    determines the latest run, so a late-arriving older run does not replace it. ``clock`` supplies the
    time for the checks, defaulting to the ledger's.
    """

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        merge_ledger_entries(warehouse, batch_df)
        successful_run_ids = get_partition_labels(
            tables.STAGING, ledger.get_successful_runs(batch_df)
        )
        drafts = (
            draft_marts(warehouse, successful_run_ids, rules=rules)
            if successful_run_ids
            else []
        )
        return [*drafts, draft_checks(warehouse.preview(*drafts), clock(), rules)]

    define_latest_views(warehouse)
    return publish_batches(warehouse, "marts", ledger_entries, process_batch, every)
