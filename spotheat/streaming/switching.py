"""Tracking of forecast hours whose action (heating, ventilation or none) changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spotheat import tables
from spotheat.functions.clock import week_of
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.sources.warehouse import Draft, Warehouse
from spotheat.streaming.runner import publish_batches
from spotheat.streaming.summaries import append_and_summarize
from spotheat.tables import LOCATION_HOUR, Partitioning, Table, required

_BY_WEEK = Partitioning("week", lambda: week_of(col("forecast_time").cast("date")))

READINGS = Table(
    "monitor.action_readings",
    [
        required("location_id", tables.TEXT),
        required("forecast_time", tables.TIMESTAMP_NTZ),
        required("fetched_at", tables.TIMESTAMP),
        required("load_seq", tables.BIGINT),
        required("action", tables.TEXT),
    ],
    key=[*LOCATION_HOUR, "fetched_at", "load_seq"],
    partitioning=_BY_WEEK,
)

ACTION_CHANGES = Table(
    "monitor.action_changes",
    [
        required("location_id", tables.TEXT),
        required("forecast_time", tables.TIMESTAMP_NTZ),
        required("readings", tables.BIGINT),
        required("changes", tables.BIGINT),
        required("first_action", tables.TEXT),
        required("last_action", tables.TEXT),
        required("last_changed_at", tables.TIMESTAMP),
    ],
    key=LOCATION_HOUR,
    partitioning=_BY_WEEK,
)


def action_readings(corrections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the action for each re-fetched hour, dropping rows with a null location, time or temperature."""
    return (
        corrections.withColumn("action", rules.action())
        .select(READINGS.columns)
        .dropna()
    )


def action_changes(readings: DataFrame) -> DataFrame:
    """Return the location-hours whose action changed between consecutive fetches, ignoring duplicates.

    An hour can be fetched any number of times. To avoid skew, its readings are range-partitioned into
    consecutive segments, aggregated per segment, and then merged across segments.
    """
    segments_df = (
        readings.distinct()
        .repartitionByRange(*READINGS.key)
        .select(
            *LOCATION_HOUR,
            spark_partition_id().alias("stretch"),
            struct("fetched_at", "load_seq", "action").alias("first"),
            struct("fetched_at", "load_seq", "action").alias("last"),
            lit(1).alias("readings"),
            lit(0).alias("changes"),
            lit(None).cast("timestamp").alias("last_changed_at"),
        )
    )
    merged_df = _merge_segments(
        _merge_segments(segments_df, [*LOCATION_HOUR, "stretch"]), LOCATION_HOUR
    )
    action_cols = {
        "first_action": col("first.action"),
        "last_action": col("last.action"),
    }
    return (
        merged_df.filter(col("changes") > 0)
        .withColumns(action_cols)
        .select(ACTION_CHANGES.columns)
    )


def follow_actions(
    warehouse: Warehouse,
    corrections: DataFrame,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Update ``ACTION_CHANGES`` from a stream of re-fetched hourly rows.

    A late-arriving reading can fall between any two existing ones, so all readings are retained.
    """

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        readings_df = action_readings(batch_df, rules).distinct()
        return append_and_summarize(
            warehouse, READINGS, readings_df, ACTION_CHANGES, action_changes
        )

    return publish_batches(warehouse, "actions", corrections, process_batch, every)


def _merge_segments(segments_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge consecutive segments per group, counting an extra change at each boundary where the action differs."""
    previous_action = lag("last.action").over(
        Window.partitionBy(group_cols).orderBy("first")
    )
    changed_at = when(col("first.action") != previous_action, col("first.fetched_at"))
    return (
        segments_df.withColumn("changed_at", changed_at)
        .groupBy(group_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("readings").alias("readings"),
            (F.sum("changes") + count("changed_at")).alias("changes"),
            F.max(greatest("last_changed_at", "changed_at")).alias("last_changed_at"),
        )
    )
