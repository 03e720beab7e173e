"""Transform job that builds the fact, hourly and daily marts from staging."""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, collect_set, count, count_if

from spotheat import tables
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.jobs import archive
from spotheat.jobs.archive import TRANSFORM_PROGRESS_KEY
from spotheat.jobs.locations import sync_locations
from spotheat.jobs.publishing import redone_on_conflict
from spotheat.operators import ledger, marts
from spotheat.operators.scaling import (
    BROADCAST_ROWS,
    broadcast_if_small,
    fits_broadcast,
)
from spotheat.session import run_concurrently
from spotheat.sources.bucketed import BucketedTables
from spotheat.sources.layout import conform_to_schema
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.tables import Table

log = logging.getLogger(__name__)

LATEST_RUN_VIEW = "latest_load_run"
LATEST_VIEWS = {
    tables.FACT: "latest_weather_forecast",
    tables.HOURLY: "latest_hourly_weather_score",
    tables.DAILY: "latest_daily_weather_summary",
}

# Approximate number of locations per (run_id, share) slice. In the bucketed join, each task processes whole slices.
LOCATIONS_PER_SLICE = 20_000

_SLICE_KEYS = ["run_id", "share"]
_BUILT_WITH = "transform rules"
_DAILY_ROWS = "daily rows"
_DAILY_STATE = "daily rows counted in"


@dataclass(frozen=True)
class MartCounts:
    """Row counts of the daily mart, in total and for the latest successful run.

    ``rebuilt_runs`` is None after a full rebuild. ``written`` maps each table name to the number of rows written.
    """

    daily_rows: int
    latest_daily_rows: int
    rebuilt_runs: Sequence[str] | None = field(default=None, compare=False)
    written: Mapping[str, int] = field(default_factory=dict, compare=False)


@redone_on_conflict
def transform(
    warehouse: Warehouse,
    location_list: DataFrame | None,
    incremental: bool = False,
    rules: Rules = DEFAULT_RULES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> MartCounts:
    """Sync locations if a list is given, then rebuild the three marts from all staged and archived runs.

    ``incremental`` produces the same marts but rebuilds only runs whose hourly data changed since the last
    transform or that contain an added or renamed location. Changing ``rules`` forces a full rebuild.
    Row counts are collected during the write, and the daily mart's total is saved for the next transform.
    """
    if location_list is not None:
        sync_locations(warehouse, location_list)
    progress = {TRANSFORM_PROGRESS_KEY: warehouse.commit, _BUILT_WITH: _checksum(rules)}
    use_incremental = (
        incremental and warehouse.progress(_BUILT_WITH) == progress[_BUILT_WITH]
    )
    run_ids = _find_stale_runs(warehouse) if use_incremental else None
    latest_run_ids = get_latest_run_ids(warehouse.read(tables.RUNS))
    observations = {}

    def observe_row_counts(table: Table, df: DataFrame) -> DataFrame:
        metrics = count("*").alias("rows"), count_if(
            col("run_id").isin(latest_run_ids)
        ).alias("latest")
        return conform_to_schema(df, table).observe(
            observations.setdefault(table.name, Observation()), *metrics
        )

    drafts, locations_draft, (unchanged_count, unchanged_latest_count) = (
        run_concurrently(
            warehouse.spark,
            lambda: draft_marts(
                warehouse,
                run_ids,
                rules=rules,
                broadcast_rows=broadcast_rows,
                on_write=observe_row_counts,
            ),
            lambda: warehouse.replace(
                tables.BUILT_LOCATIONS, warehouse.read(tables.LOCATIONS), clustered=True
            ),
            lambda: _count_unchanged_daily_rows(warehouse, run_ids, latest_run_ids),
        )
    )
    daily_metrics = observations[tables.DAILY.name].get
    written = {name: obs.get["rows"] for name, obs in observations.items()}
    counts = MartCounts(
        unchanged_count + daily_metrics["rows"],
        unchanged_latest_count + daily_metrics["latest"],
        run_ids,
        written,
    )
    progress |= {
        _DAILY_ROWS: counts.daily_rows,
        _DAILY_STATE: _daily_mart_checksum(warehouse.preview(*drafts)),
    }
    warehouse.publish(*drafts, locations_draft, progress=progress)
    define_latest_views(warehouse)
    log.info(
        "Daily mart: %d rows, %d of the latest run.",
        counts.daily_rows,
        counts.latest_daily_rows,
    )
    return counts


def draft_marts(
    warehouse: Warehouse,
    run_ids: Sequence[str] | None = None,
    targets: Sequence[Table] = tables.MARTS,
    rules: Rules = DEFAULT_RULES,
    broadcast_rows: int = BROADCAST_ROWS,
    on_write: Callable[[Table, DataFrame], DataFrame] = lambda table, df: df,
) -> list[Draft]:
    """Write drafts of the ``targets`` for all or selected runs, and quarantine the priced rows they exclude.

    Stored staging data is already partitioned by run, so the fact mart is a projection of the staging scan,
    the hourly mart is a projection of the facts, and only the daily partial aggregates are shuffled. Rows from
    a flat input or the archive are first repartitioned by run. A location dimension larger than
    ``broadcast_rows`` uses a bucketed join instead of a broadcast, which also avoids shuffling stored hourly
    rows. ``on_write`` is applied to each table's DataFrame before it is written.
    """
    names = warehouse.read(tables.LOCATIONS).select(tables.BUILT_LOCATIONS.columns)
    staged = warehouse.read(tables.STAGING, run_ids)
    archived = archive.read_archived_hours(warehouse, run_ids).select(staged.columns)
    requires_scoring = any(mart is not tables.FACT for mart in targets)

    def write_draft(table: Table, df: DataFrame) -> Draft:
        return warehouse.replace(table, on_write(table, df), run_ids, clustered=True)

    def build_outputs(
        joined_df: DataFrame, bucket_keys: Sequence[str] = ()
    ) -> dict[Table, DataFrame]:
        mart_dfs = marts.build_from_located_hours(joined_df, rules, bucket_keys)
        unscorable_df = marts.find_unscorable_hours(joined_df, requires_scoring)
        return {mart: mart_dfs[mart] for mart in targets} | {
            tables.UNSCORED_HOURS: unscorable_df
        }

    if not fits_broadcast(names, broadcast_rows):
        with _join_locations_bucketed(warehouse, staged, archived, names) as joined_df:
            return run_concurrently(
                warehouse.spark,
                *(
                    partial(write_draft, *output)
                    for output in build_outputs(joined_df, _SLICE_KEYS).items()
                ),
            )

    lookup_df = broadcast(names)
    hourly_grain_marts = [
        mart for mart in (tables.FACT, tables.HOURLY) if mart in targets
    ]

    def build_partitioned_facts(hours_df: DataFrame, is_partitioned: bool) -> DataFrame:
        facts_df = marts.filter_priced_hours(hours_df).select(tables.FACT.columns)
        return marts.join_hours_to_locations(
            facts_df if is_partitioned else warehouse.gathered(tables.FACT, facts_df),
            lookup_df,
        )

    def write_hourly_grain_marts() -> list[Draft]:
        source_df = build_partitioned_facts(
            staged, warehouse.has(tables.STAGING)
        ).union(build_partitioned_facts(archived, False))
        drafts = []
        for mart in hourly_grain_marts:
            if drafts:
                source_df = build_partitioned_facts(
                    warehouse.preview(*drafts).read(tables.FACT, run_ids), True
                )
            drafts.append(
                write_draft(
                    mart, marts.build_from_located_hours(source_df, rules)[mart]
                )
            )
        return drafts

    hours_df = staged.union(archived)
    outputs = build_outputs(marts.join_hours_to_locations(hours_df, lookup_df))
    if tables.DAILY in outputs:
        # Join location names after aggregating to keep them out of the partial aggregates and the shuffle.
        outputs[tables.DAILY] = marts.build_daily_summary(
            hours_df, lookup_df.dropna(subset="location_name"), rules
        )
    output_items = outputs.items()
    writers = (
        partial(write_draft, table, warehouse.gathered(table, df))
        for table, df in output_items
        if table not in hourly_grain_marts
    )
    hourly_drafts, *drafts = run_concurrently(
        warehouse.spark, write_hourly_grain_marts, *writers
    )
    return [*hourly_drafts, *drafts]


def get_latest_run_ids(runs_df: DataFrame) -> list[str]:
    """Return the latest successful run's ID as a list of partition labels, empty if there is no such run."""
    return get_partition_labels(tables.STAGING, ledger.get_latest_run(runs_df))


def define_latest_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the four ``latest_*`` temporary views and keep them pointed at the latest run.

    The views track changes published through this ``warehouse`` instance. To pick up changes from another
    process, refresh the warehouse and call this again. Use ``prefix`` to namespace the views per warehouse.
    """

    def refresh_views(changed_tables: set[str]) -> None:
        if changed_tables & {table.name for table in (tables.RUNS, *tables.MARTS)}:
            runs_df = warehouse.read(tables.RUNS)
            ledger.get_latest_run(runs_df).createOrReplaceTempView(
                prefix + LATEST_RUN_VIEW
            )
            latest_run_ids = get_latest_run_ids(runs_df)
            for mart, view in LATEST_VIEWS.items():
                warehouse.read(mart, latest_run_ids).createOrReplaceTempView(
                    prefix + view
                )

    refresh_views({tables.RUNS.name})
    warehouse.listeners[prefix + LATEST_RUN_VIEW] = refresh_views


@contextmanager
def _join_locations_bucketed(
    warehouse: Warehouse, staged: DataFrame, archived: DataFrame, names: DataFrame
) -> Iterator[DataFrame]:
    """Run ``join_hours_to_locations`` as a bucketed join, replicating each location name per run that uses it.

    Both sides are bucketed by ``run_id`` and ``share``. Each slice falls within one mart partition, so the marts
    are written directly from the join, and a large run is spread over as many tasks as it has slices. Each task
    builds a hash table of its bucket's location names, which avoids sorting the hourly rows for each mart.
    """
    num_slices = warehouse.buckets * max(
        math.ceil(names.count() / warehouse.buckets / LOCATIONS_PER_SLICE), 1
    )
    slice_col = tables.get_location_bucket(num_slices)
    staged, archived = (
        marts.filter_priced_hours(df).withColumn("share", slice_col)
        for df in (staged, archived)
    )
    with BucketedTables.open(warehouse.spark, _SLICE_KEYS) as bucketed:
        staged = staged if warehouse.has(tables.STAGING) else bucketed.dealt(staged)
        hours_df = bucketed.table(staged.union(bucketed.dealt(archived)))
        run_locations_df = (
            hours_df.select(*_SLICE_KEYS, "location_id")
            .distinct()
            .join(names.hint("merge"), "location_id")
        )
        yield marts.join_hours_to_locations(
            hours_df,
            bucketed.table(bucketed.dealt(run_locations_df)).hint("shuffle_hash"),
            _SLICE_KEYS,
        )


def _find_stale_runs(warehouse: Warehouse) -> list[str]:
    """Return the IDs of runs with changed hours or locations. The location check scans only affected buckets."""
    stale_run_ids = archive.get_changed_run_ids(
        warehouse, warehouse.progress(TRANSFORM_PROGRESS_KEY)
    )
    previous_df = warehouse.read(tables.BUILT_LOCATIONS)
    combined_df = previous_df.union(
        warehouse.read(tables.LOCATIONS).select(previous_df.columns)
    )
    changed_df = broadcast_if_small(
        combined_df.groupBy(previous_df.columns)
        .count()
        .filter("count = 1")
        .select("location_id")
    )
    if buckets := changed_df.agg(
        collect_set(tables.get_location_bucket(warehouse.buckets))
    ).first()[0]:
        for table in (tables.STAGING, tables.ARCHIVE):
            partitions = [
                (label, bucket)
                for label in warehouse.folders(table)
                for bucket in buckets
            ]
            hours_df = warehouse.read(
                table, partitions if warehouse.has(table) else None
            )
            stale_run_ids.update(
                get_partition_labels(
                    tables.STAGING,
                    hours_df.join(changed_df, "location_id", "left_semi"),
                )
            )
    return sorted(stale_run_ids)


def _count_unchanged_daily_rows(
    warehouse: Warehouse,
    rebuilt_run_ids: Sequence[str] | None,
    latest_run_ids: list[str],
) -> tuple[int, int]:
    """Count the daily rows outside ``rebuilt_run_ids``, in total and for the latest run.

    The full mart is recounted only if another job has changed it since the last transform.
    """
    if rebuilt_run_ids is None:
        return 0, 0
    is_saved_count_valid = warehouse.progress(_DAILY_STATE) == _daily_mart_checksum(
        warehouse
    )
    total_count = (
        warehouse.progress(_DAILY_ROWS)
        if is_saved_count_valid
        else warehouse.read(tables.DAILY).count()
    )
    replaced_count, latest_count = (
        warehouse.read(tables.DAILY, run_ids).count()
        for run_ids in (rebuilt_run_ids, {*latest_run_ids} - {*rebuilt_run_ids})
    )
    return total_count - replaced_count, latest_count


def _daily_mart_checksum(warehouse: Warehouse) -> int:
    return _checksum(sorted(warehouse.folders(tables.DAILY).items()))


def _checksum(value: object) -> int:
    return zlib.crc32(repr(value).encode())
