"""Tests for rebuilding the marts and propagating corrections to staging and the marts."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from spotheat import Warehouse, tables
from spotheat.jobs.archive import read_archived_hours, prune_staging
from spotheat.jobs.transform import LATEST_RUN_VIEW, LATEST_VIEWS, MartCounts, transform
from spotheat.tables import INCOMING_CORRECTIONS, LOCATION_LIST, MARTS, RUNS, STAGING
from tests.physical import get_physical_plan
from tests.rows import (
    at_hour,
    create_df,
    hour,
    location,
    prices,
    reopen_warehouse,
    run,
    publish_tables,
    values,
)

STAGING_ROWS = [
    hour(0, 1),
    hour(1, None),
    hour(24),
    hour(48),
    hour(0, location_id="unknown"),
    hour(0, run_id="failed"),
]
BATCH = [
    hour(0, 3, load_seq=2, location_name="Renamed"),
    hour(0, 2, load_seq=1),
    hour(1, 4, load_seq=8),
    hour(24, None, load_seq=3),
    hour(72, 4, load_seq=5, location_name="Second"),
    hour(72, 5, load_seq=4, location_name="First"),
    hour(48, load_seq=6, run_id="unknown", source_url=None),
    hour(48, load_seq=7, fetched_at=None),
    hour(48, load_seq=7, fetched_at=None),
]


@pytest.fixture
def filled(warehouse):
    publish_tables(
        warehouse, {RUNS: [run("r1"), run("failed", 1, "error")], STAGING: STAGING_ROWS}
    )
    return warehouse


def rebuild(warehouse, location_name="A", **options):
    return transform(
        warehouse,
        create_df(LOCATION_LIST, [location(location_name=location_name)]),
        **options,
    )


def collect_tables(warehouse, *table_defs):
    return [values(reopen_warehouse(warehouse).read(table)) for table in table_defs]


def test_builds_all_runs_and_exposes_latest_run_in_views(spark, filled):
    assert rebuild(filled) == MartCounts(daily_rows=4, latest_daily_rows=3)
    assert [filled.read(mart).count() for mart in MARTS] == [5, 4, 4]
    assert [
        spark.table(view).count() for view in (LATEST_RUN_VIEW, *LATEST_VIEWS.values())
    ] == [1, 4, 3, 3]
    assert values(filled.read(tables.UNSCORED_HOURS), "reasons") == [
        "null_temperature",
        "unknown_location",
    ]
    parquet_df = spark.read.parquet(*filled.folders(tables.DAILY)["r1"])
    assert dict(parquet_df.dtypes)["estimated_savings_eur"] == "decimal(10,2)"


def test_interrupted_rebuild_preserves_previous_marts(filled, stop_before_publishing):
    rebuild(filled)
    previous_marts = collect_tables(filled, *MARTS)
    stop_before_publishing(tables.DAILY)
    with pytest.raises(InterruptedError):
        rebuild(filled, "Renamed")
    assert collect_tables(filled, *MARTS) == previous_marts

    rebuild(filled, "Renamed")
    assert set(values(filled.read(tables.DAILY), "location_name")) == {"Renamed"}


def test_incremental_transform_builds_only_changed_runs_and_matches_full_rebuild(
    filled,
):
    rebuild(filled, incremental=True)
    unchanged_folders = filled.folders(tables.DAILY)["r1"]
    filled.publish(
        filled.replace(
            STAGING,
            create_df(STAGING, [hour(0, None, run_id="new")]),
            ["failed", "new"],
        )
    )

    rebuild(filled, incremental=True)
    assert filled.folders(tables.DAILY) == {"r1": unchanged_folders}
    incremental_result = collect_tables(filled, *MARTS, tables.UNSCORED_HOURS)
    rebuild(filled)
    assert collect_tables(filled, *MARTS, tables.UNSCORED_HOURS) == incremental_result


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans_by_table = {}
    original_write = Warehouse._write

    def capture_plan_and_write(self, table, df):
        plans_by_table[table.name] = get_physical_plan(df)
        return original_write(self, table, df)

    monkeypatch.setattr(Warehouse, "_write", capture_plan_and_write)
    return plans_by_table


def corrupt_files(folders):
    """Corrupt the Parquet files in these folders so that any job reading them fails."""
    for file in (file for folder in folders for file in Path(folder).glob("*.parquet")):
        file.write_text("not Parquet")


@pytest.fixture
def three_months(warehouse):
    """Return a warehouse with built marts and two superseded runs covering different months."""
    staging_rows = [
        hour(0, run_id="jan"),
        hour(500, run_id="spring"),
        hour(1200, run_id="spring"),
        hour(),
    ]
    publish_tables(
        warehouse,
        {RUNS: [run("jan", 0), run("spring", 1), run("r1", 2)], STAGING: staging_rows},
    )
    rebuild(warehouse)
    return warehouse


def test_transform_after_pruning_skips_rebuild_and_counts_without_rescan(three_months):
    prune_staging(three_months)
    corrupt_files(
        [
            *three_months.folders(tables.DAILY)["spring"],
            *three_months.folders(tables.ARCHIVE)["2026-01"],
        ]
    )
    counts = rebuild(three_months, incremental=True)
    assert (counts, counts.rebuilt_runs, set(counts.written.values())) == (
        MartCounts(4, 1),
        [],
        {0},
    )


def test_counts_reflect_daily_mart_changes_from_another_job(three_months):
    three_months.publish(
        three_months.replace(tables.DAILY, create_df(tables.DAILY, []), ["spring"])
    )
    assert rebuild(three_months, incremental=True) == MartCounts(2, 1)


def test_archive_index_entry_without_months_scans_all_partitions(warehouse):
    publish_tables(
        warehouse,
        {
            tables.ARCHIVE: [hour(0), hour(500)],
            tables.ARCHIVED_RUNS: [{"run_id": "r1"}],
        },
    )
    publish_tables(warehouse, {STAGING: [hour(1200)]})
    prune_staging(warehouse)
    assert read_archived_hours(warehouse, ["r1"]).count() == 3
