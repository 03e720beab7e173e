"""Alerts for high demand or high prices during action hours, deduplicated across runs per location and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spotheat import tables
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.marts import filter_priced_hours
from spotheat.operators.scaling import checkpoint
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.streaming.runner import publish_batches
from spotheat.streaming.summaries import append_and_summarize
from spotheat.tables import Table, required

# Each batch appends its own partial daily aggregates, so a key may have several rows here.
DEMAND_SHARES = Table(
    "monitor.demand_shares",
    [
        required("run_id", tables.TEXT),
        required("location_id", tables.TEXT),
        required("forecast_date", tables.DATE),
        required("action_hours", tables.INT),
        required("max_price_eur_mwh", tables.EUROS),
    ],
    key=tables.DAY_KEY,
    partitioning=tables.BY_FORECAST_WEEK,
)

PENDING_SHARES = Table(
    "monitor.waiting_demand_shares",
    DEMAND_SHARES.fields,
    DEMAND_SHARES.key,
    tables.BY_RUN,
)

ALERTS = Table(
    "monitor.energy_alerts",
    [
        required("location_id", tables.TEXT),
        required("forecast_date", tables.DATE),
        required("kind", tables.TEXT),
        required("first_run_id", tables.TEXT),
        required("action_hours", tables.INT),
        required("max_price_eur_mwh", tables.EUROS),
        required("runs", tables.BIGINT),
    ],
    key=["location_id", "forecast_date", "kind"],
    partitioning=tables.BY_FORECAST_WEEK,
)


def demand_shares(staging_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the count and maximum price of action hours per run, location and date."""
    return (
        filter_priced_hours(staging_df)
        .filter(rules.acts())
        .groupBy(tables.DAY_KEY)
        .agg(
            count("*").alias("action_hours"),
            F.max("price_eur_mwh").alias("max_price_eur_mwh"),
        )
    )


def alerts(
    demand_df: DataFrame, runs_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each alert with the number of successful runs that triggered it and the metrics from the first one."""
    alert_kinds = array(
        when(col("action_hours") >= rules.high_demand_hours, "high_demand"),
        when(col("max_price_eur_mwh") >= rules.high_price_eur_mwh, "high_price"),
    )
    run_metrics = struct(
        "fetched_at",
        col("run_id").alias("first_run_id"),
        "action_hours",
        "max_price_eur_mwh",
    )
    return (
        demand_df.groupBy(tables.DAY_KEY)
        .agg(
            F.sum("action_hours").alias("action_hours"),
            F.max("max_price_eur_mwh").alias("max_price_eur_mwh"),
        )
        .withColumn("kind", explode(array_compact(alert_kinds)))
        .join(ledger.get_successful_runs(runs_df), "run_id")
        .groupBy(ALERTS.key)
        .agg(F.min(run_metrics).alias("first"), count("*").alias("runs"))
        .select(*ALERTS.key, "first.*", "runs")
        .drop("fetched_at")
    )


def follow_demand(
    warehouse: Warehouse,
    staged: DataFrame,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Update ``ALERTS`` from a stream of staged rows. A day's hourly rows may span several batches.

    Rows usually arrive mid-run. Their partial aggregates stay pending until the ledger marks the run as successful.
    """

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        runs_df = warehouse.read(tables.RUNS)
        demand_df = checkpoint(demand_shares(batch_df, rules))
        successful_df = ledger.get_successful_runs(runs_df)
        pending_run_ids = list(warehouse.folders(PENDING_SHARES))
        ready_run_ids = get_partition_labels(
            PENDING_SHARES, successful_df.filter(col("run_id").isin(pending_run_ids))
        )
        ready_df = demand_df.join(successful_df, "run_id", "left_semi").unionByName(
            warehouse.read(PENDING_SHARES, ready_run_ids)
        )
        return [
            warehouse.append(
                PENDING_SHARES,
                demand_df.join(successful_df, "run_id", "left_anti"),
                dropping=ready_run_ids,
            ),
            *append_and_summarize(
                warehouse,
                DEMAND_SHARES,
                ready_df,
                ALERTS,
                lambda df: alerts(df, runs_df, rules),
            ),
        ]

    return publish_batches(
        warehouse, "alerts", staged, process_batch, every, waits_for=[tables.RUNS]
    )
