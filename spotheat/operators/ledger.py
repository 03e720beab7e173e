"""Operators on the run ledger, which has one row per load. Runs are ordered by start time, with ties broken by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftleft,
    struct,
    unix_date,
    when,
)

from spotheat.functions.clock import to_local_date
from spotheat.functions.labels import RUNNING, SUCCESS
from spotheat.operators.scaling import with_position


def get_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that loaded successfully. This does not imply that marts were built or checks passed."""
    return runs.filter(col("status") == SUCCESS)


def get_open_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose load is pending or was interrupted."""
    return runs.filter(col("status") == RUNNING)


def get_recent_runs(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most recent runs of any status, newest first."""
    return runs.orderBy(desc("fetched_at"), desc("run_id")).limit(limit)


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the latest successful run (at most one row)."""
    return get_recent_runs(get_successful_runs(runs), 1)


def get_previous_run(runs: DataFrame) -> DataFrame:
    """Return the second most recent successful run (at most one row)."""
    return get_recent_runs(get_successful_runs(runs), 2).offset(1)


def belongs_to_run(run: DataFrame) -> Column:
    """Return whether a row's ``run_id`` matches the single-row DataFrame ``run``.

    Unlike a join, the scalar subquery is pushed down to the Parquet scan, which then prunes other runs'
    partitions and row groups.
    """
    return col("run_id") == run.select("run_id").scalar()


def filter_to_latest_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to the latest successful run, without falling back to an older run if it has no rows."""
    return df.filter(belongs_to_run(get_latest_run(runs)))


def run_order(runs: DataFrame) -> DataFrame:
    """Return ``run_id``, its start time as ``run_fetched_at``, and a ``run_order`` that is greater for newer runs.

    A single integer lets callers pick the latest record with a hash aggregate over narrow rows; comparing a
    timestamp and a string id would force a sort. The high 32 bits hold the day, the low 32 the rank within it.
    """
    epoch_day = unix_date(to_local_date("fetched_at")).cast("bigint")
    rank_in_day = row_number().over(
        Window.partitionBy(epoch_day).orderBy("fetched_at", "run_id")
    )
    return runs.select(
        "run_id",
        col("fetched_at").alias("run_fetched_at"),
        (shiftleft(epoch_day, 32) + rank_in_day).alias("run_order"),
    )


def with_run_as_of(events: DataFrame, timestamp_col: str, runs: DataFrame) -> DataFrame:
    """Add the latest successful ``run_id`` as of each event's ``timestamp_col``, or null before the first run.

    A run is valid from its start until the next run starts. Each interval is exploded by day, so the
    as-of join becomes an equi-join that compares an event with only the few runs valid on its day.
    Events after the last run's day use that day as their join key.
    """
    starts = with_position(
        get_successful_runs(runs).select("run_id", "fetched_at"),
        ["fetched_at", "run_id"],
    )
    ends = starts.select(
        (col("position") - 1).alias("position"), col("fetched_at").alias("_until")
    )
    days = sequence(
        to_local_date("fetched_at"), to_local_date(coalesce("_until", "fetched_at"))
    )
    intervals = starts.join(ends, "position", "left").select(
        "run_id",
        col("fetched_at").alias("_since"),
        "_until",
        explode(days).alias("_run_day"),
    )
    last_day = get_latest_run(runs).select(to_local_date("fetched_at")).scalar()
    join_condition = (
        (col("_day") == col("_run_day"))
        & (col(timestamp_col) >= col("_since"))
        & (col("_until").isNull() | (col(timestamp_col) < col("_until")))
    )
    dated_events = events.withColumn(
        "_day", least(to_local_date(timestamp_col), last_day)
    )
    return dated_events.join(intervals, join_condition, "left").select(
        *events.columns, "run_id"
    )


def unknown(runs: DataFrame, known_runs: DataFrame) -> DataFrame:
    """Return the ``runs`` that are not in ``known_runs``."""
    return runs.join(known_runs.select("run_id"), "run_id", "left_anti")


def build_revision_events(runs: DataFrame, **changes: object) -> DataFrame:
    """Build events that increment the revision of tracked ``runs`` and apply the column values in ``changes``."""
    next_revision = coalesce("revision", lit(0)) + 1
    return runs.withColumns(
        {name: lit(value) for name, value in changes.items()}
        | {"revision": next_revision}
    )


def get_current_states(events: DataFrame) -> DataFrame:
    """Return each run's highest-revision event, breaking ties by earliest ``entry``.

    Rows with a null ``entry`` are previously reduced states, so incremental and full reductions give the same result.
    """
    sort_key = struct(coalesce("revision", lit(-1)), -coalesce("entry", lit(0)))
    return (
        events.groupBy("run_id")
        .agg(max_by(struct("*"), sort_key).alias("state"))
        .select("state.*")
    )


def holds(events: DataFrame) -> DataFrame:
    """Return one row per lease that a load held on a run, numbered from 1 per run as ``hold``.

    Each row has the load as ``owner``, ``taken_at``, ``ended_at``, ``renewals`` and an ``ending``: the run's final
    status, ``released``, ``resumed`` (by the same owner), ``expired`` (taken over by another owner), or null while
    the lease is held. Claims that lost a conflict with an earlier entry are excluded.
    """
    deduplicated = events.groupBy("run_id", "revision").agg(
        min_by(struct("*"), "entry").alias("event")
    )
    revision_window = Window.partitionBy("run_id").orderBy("revision")
    is_lease_start = col("holder").isNotNull() & ~col("holder").eqNullSafe(
        lag("holder").over(revision_window)
    )
    transitions = deduplicated.select("event.*").select(
        "*",
        count_if(is_lease_start).over(revision_window).cast("int").alias("hold"),
        lead(struct("status", "owner", "holder", "recorded_at"))
        .over(revision_window)
        .alias("next"),
    )
    leases = (
        transitions.filter(col("holder").isNotNull())
        .groupBy("run_id", "hold", "owner")
        .agg(
            F.min("recorded_at").alias("taken_at"),
            (count("*") - 1).alias("renewals"),
            max_by("next", "revision").alias("next"),
        )
    )
    end_reason = (
        when(col("next.status") != RUNNING, col("next.status"))
        .when(col("next").isNotNull() & col("next.holder").isNull(), "released")
        .when(col("next.owner") == col("owner"), "resumed")
        .when(col("next").isNotNull(), "expired")
    )
    ended_at = col("next.recorded_at").alias("ended_at")
    return leases.select(
        "run_id",
        "hold",
        "owner",
        "taken_at",
        ended_at,
        "renewals",
        end_reason.alias("ending"),
    )


def get_claimable_runs(runs: DataFrame, owner: str, now: Column) -> DataFrame:
    """Return the open tracked runs that have no lease, have an expired lease, or already belong to ``owner``."""
    return get_open_runs(runs).filter(
        col("holder").isNull() | (col("held_until") <= now) | (col("owner") == owner)
    )


def build_events_from_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Build events for external ``entries`` that add a new run or advance the status of a tracked one."""
    known_runs = runs.select(
        "run_id", "revision", "owner", _progress().alias("reached")
    )
    should_apply = col("reached").isNull() | (_progress() > col("reached"))
    return build_revision_events(
        deduplicate_run_entries(entries)
        .join(known_runs, "run_id", "left")
        .filter(should_apply)
        .drop("reached")
    )


def deduplicate_run_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries to one row per run, regardless of input order.

    A final status takes precedence over running, and success over an earlier attempt's error.
    """
    ranked_entry = struct(_progress(), struct("*").alias("entry"))
    return (
        entries.groupBy("run_id")
        .agg(F.max(ranked_entry).alias("furthest"))
        .select("furthest.entry.*")
    )


def close_runs(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update open runs with the ``status`` and ``message`` in ``outcomes``. Closed and unknown runs are ignored."""
    updates = outcomes.select("run_id", struct("status", "message").alias("closing"))
    should_close = (col("status") == RUNNING) & col("closing").isNotNull()
    state = when(should_close, col("closing")).otherwise(struct("status", "message"))
    return (
        runs.join(updates, "run_id", "left")
        .withColumns({"status": state["status"], "message": state["message"]})
        .drop("closing")
    )


def decide_retention(runs: DataFrame, staging: DataFrame) -> DataFrame:
    """Mark open runs and each UTC day's latest successful run as ``keep``, and all others as ``archive``.

    Runs that have staged rows but no ledger entry are archived too.
    """
    latest_per_day = (
        get_successful_runs(runs)
        .groupBy(to_local_date("fetched_at"))
        .agg(F.max(struct("fetched_at", "run_id"))["run_id"].alias("run_id"))
    )
    retained_run_ids = latest_per_day.select("run_id").union(
        get_open_runs(runs).select("run_id")
    )
    all_run_ids = runs.select("run_id").union(staging.select("run_id")).distinct()
    decisions = all_run_ids.join(
        retained_run_ids.withColumn("decision", lit("keep")), "run_id", "left"
    )
    return decisions.fillna("archive", ["decision"])


def _progress() -> Column:
    return struct(
        (col("status") == SUCCESS).alias("succeeded"),
        (col("status") != RUNNING).alias("closed"),
    )
