"""Archiving of superseded runs. A run's hourly rows are in either staging or the archive, never both.

The archive is partitioned by month. An index maps each run to its months for partition pruning. It also
distinguishes moved rows from changed rows, so archiving alone does not trigger a mart rebuild.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_list,
    collect_set,
    every,
    flatten,
    lit,
    when,
)

from spotheat.jobs.publishing import Write, redone_on_conflict
from spotheat.operators import ledger
from spotheat.operators.scaling import checkpoint
from spotheat.session import run_concurrently
from spotheat.sources.layout import conform_to_schema, empty
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.tables import ARCHIVE, ARCHIVED_RUNS, RUNS, SEQUENCED_STAGING, STAGING

# Progress key under which the transform job records the last commit reflected in the marts.
TRANSFORM_PROGRESS_KEY = "transform"


@redone_on_conflict
def prune_staging(warehouse: Warehouse) -> DataFrame:
    """Move superseded runs from staging to the monthly archive and return each run's retention decision.

    Both tables are updated in one commit, so the job is idempotent. The marts and the files of
    retained runs are not rewritten. Archived runs still accept corrections and are included in
    transforms. Changes not yet applied to the marts remain pending after a run is archived.
    """
    decisions = checkpoint(
        ledger.decide_retention(warehouse.read(RUNS), warehouse.read(STAGING))
    )
    runs_to_archive = decisions.filter(col("decision") == "archive")
    superseded_ids = get_partition_labels(STAGING, runs_to_archive)
    hourly_df = warehouse.read(SEQUENCED_STAGING, superseded_ids)
    current_commit = lit(warehouse.commit)
    is_dirty = col("run_id").isin(
        warehouse.changed_since(STAGING, warehouse.progress(TRANSFORM_PROGRESS_KEY))
    )
    entries = _build_index_entries(
        hourly_df,
        moved_after=current_commit,
        changed_after=when(is_dirty, current_commit),
    )
    placeholder_entries = conform_to_schema(
        runs_to_archive.withColumn("months", array()), ARCHIVED_RUNS
    )
    # Keys can collide with the archive only if another writer has restaged an archived run.
    write_fn = (
        warehouse.merge
        if get_archived_run_ids(warehouse, warehouse.folders(STAGING))
        else warehouse.append
    )
    drafts = run_concurrently(
        warehouse.spark,
        lambda: write_fn(ARCHIVE, hourly_df),
        lambda: warehouse.replace(
            STAGING, empty(warehouse.spark, STAGING), superseded_ids
        ),
        lambda: _draft_index_upsert(warehouse, entries.union(placeholder_entries)),
    )
    warehouse.publish(*drafts)
    return decisions


def get_archived_run_ids(warehouse: Warehouse, run_ids: Collection[str]) -> list[str]:
    """Return the subset of ``run_ids`` listed in the archive index."""
    return _lookup_archived_runs(warehouse, run_ids)[0]


def read_archived_hours(
    warehouse: Warehouse, run_ids: Collection[str] | None = None
) -> DataFrame:
    """Read archived hourly rows for ``run_ids`` (default: all runs), scanning only their month partitions."""
    if run_ids is None:
        return warehouse.read(ARCHIVE)
    archived_ids, months = _lookup_archived_runs(warehouse, run_ids)
    return warehouse.read(ARCHIVE, months).filter(col("run_id").isin(archived_ids))


def get_changed_run_ids(warehouse: Warehouse, commit: int) -> set[str]:
    """Return the IDs of runs whose staged or archived rows changed after the last transform's ``commit``."""
    rewritten_ids = set(warehouse.changed_since(STAGING, commit))
    if not warehouse.has(ARCHIVED_RUNS):
        return rewritten_ids
    moved_ids, changed_ids = (
        set(
            get_partition_labels(
                STAGING, warehouse.read(ARCHIVED_RUNS).filter(col(marker_col) >= commit)
            )
        )
        for marker_col in ("moved_after", "changed_after")
    )
    archive_only_ids = moved_ids - warehouse.folders(STAGING).keys()
    return (rewritten_ids - archive_only_ids) | changed_ids


def draft_change_markers(warehouse: Warehouse, hourly_df: DataFrame) -> Draft:
    """Draft an index update recording that the next commit upserts the archived rows in ``hourly_df``."""
    return _draft_index_upsert(
        warehouse, _build_index_entries(hourly_df, changed_after=lit(warehouse.commit))
    )


def build_unarchive_writes(
    warehouse: Warehouse, run_ids: Collection[str]
) -> list[Write]:
    """Build writes that unarchive runs. Callers must restage their ``read_archived_hours`` rows in the same commit."""
    archived_ids = get_archived_run_ids(warehouse, run_ids)
    is_retained = ~col("run_id").isin(archived_ids)

    def write_partitions() -> Draft:
        _, months = _lookup_archived_runs(warehouse, archived_ids)
        return warehouse.replace(
            ARCHIVE, warehouse.read(ARCHIVE, months).filter(is_retained), months
        )

    def write_index() -> Draft:
        return warehouse.replace(
            ARCHIVED_RUNS, warehouse.read(ARCHIVED_RUNS).filter(is_retained)
        )

    return [write_partitions, write_index] if archived_ids else []


def _lookup_archived_runs(
    warehouse: Warehouse, run_ids: Collection[str]
) -> tuple[list[str], list[str] | None]:
    """Return the archived ``run_ids`` and their months (None, meaning all months, if a legacy index omits them)."""
    if not warehouse.has(ARCHIVED_RUNS):
        return [], []
    entries = warehouse.read(ARCHIVED_RUNS).filter(col("run_id").isin(list(run_ids)))
    run_months = dict(entries.select("run_id", "months").collect())
    return sorted(run_months), (
        None
        if None in run_months.values()
        else sorted(set().union(*run_months.values()))
    )


def _build_index_entries(hourly_df: DataFrame, **commit_markers: Column) -> DataFrame:
    run_months = hourly_df.groupBy("run_id").agg(
        collect_set(ARCHIVE.partitioning.label()).alias("months")
    )
    return conform_to_schema(run_months.withColumns(commit_markers), ARCHIVED_RUNS)


def _draft_index_upsert(warehouse: Warehouse, entries: DataFrame) -> Draft:
    """Draft an upsert of ``entries`` into the index, merging each run's months and keeping its latest commits."""
    merged_months = array_sort(array_distinct(flatten(collect_list("months"))))
    months = when(every(col("months").isNotNull()), merged_months).alias("months")
    latest_commits = (
        F.max(name).alias(name) for name in ("changed_after", "moved_after")
    )
    index = (
        warehouse.read(ARCHIVED_RUNS)
        .union(entries)
        .groupBy("run_id")
        .agg(months, *latest_commits)
    )
    return warehouse.replace(ARCHIVED_RUNS, index, clustered=True)
