"""Tests for creating, populating, migrating, pruning and resetting a warehouse."""

from __future__ import annotations

from dataclasses import replace

import pytest

from spotheat import tables
from spotheat.errors import ConstraintError
from spotheat.jobs import upkeep
from spotheat.jobs.archive import prune_staging
from spotheat.jobs.transform import LATEST_VIEWS, draft_marts, transform
from spotheat.operators.marts import build_daily_summary
from spotheat.tables import ARCHIVE, DAILY, LOCATIONS, RUNS, STAGING
from tests.rows import (
    create_df,
    hour,
    location,
    reopen_warehouse,
    run,
    publish_tables,
    values,
)


def get_row_counts(warehouse):
    return dict(
        values(
            upkeep.get_table_stats(reopen_warehouse(warehouse)).filter("row_count > 0"),
            "table_name",
            "row_count",
        )
    )


def test_repeated_create_and_import_is_a_noop(spark, warehouse):
    for run_id in ("first", "second"):
        upkeep.create_tables(warehouse)
        upkeep.import_tables(warehouse, {RUNS: create_df(RUNS, [run(run_id)])})
    assert all(map(reopen_warehouse(warehouse).has, tables.CORE_TABLES))
    assert get_row_counts(warehouse) == {RUNS.name: 1}
    assert values(spark.sql("SELECT run_id FROM latest_load_run")) == ["first"]
    assert all(
        spark.table(view).columns == mart.columns for mart, view in LATEST_VIEWS.items()
    )


def test_migrate_rewrites_only_old_schema_files_and_is_idempotent(spark, warehouse):
    legacy_table = replace(
        DAILY,
        fields=[field for field in DAILY.fields if not field.name.endswith("_eur")],
    )
    staging_df = create_df(STAGING, [hour(0, run_id="old"), hour(24, run_id="new")])
    daily_df = build_daily_summary(staging_df, create_df(LOCATIONS, [location()]))
    warehouse.publish(warehouse.append(legacy_table, daily_df.filter("run_id = 'old'")))
    warehouse.publish(warehouse.append(DAILY, daily_df.filter("run_id = 'new'")))
    rows_before = values(warehouse.read(DAILY))

    assert upkeep.migrate(warehouse, DAILY) == ["old"]
    assert upkeep.migrate(warehouse, DAILY) == []
    assert values(warehouse.read(DAILY)) == rows_before
    assert values(warehouse.read(DAILY), "run_id", "estimated_savings_eur") == [
        ("new", 0.25),
        ("old", None),
    ]
    parquet_df = spark.read.parquet(*warehouse.folders(DAILY)["old"])
    assert dict(parquet_df.dtypes)["estimated_savings_eur"] == "decimal(10,2)"


def test_prune_archives_by_month_and_is_idempotent(warehouse):
    runs = [
        run("eve", -1),
        run("dawn", 4),
        run("dusk", 23),
        run("failed", 23.5, "error"),
        run("open", 1, "running"),
    ]
    run_ids = [row["run_id"] for row in runs] + ["unlisted"]
    publish_tables(
        warehouse,
        {
            RUNS: runs,
            STAGING: [
                hour(time, run_id=run_id) for run_id in run_ids for time in (0, 500)
            ],
        },
    )
    folders_before = warehouse.folders(STAGING)
    for _ in range(2):
        prune_staging(warehouse)
        assert warehouse.folders(STAGING) == {
            run_id: folders_before[run_id] for run_id in ("eve", "dusk", "open")
        }
        for month in ("2026-01", "2026-02"):
            assert values(warehouse.read(ARCHIVE, [month]), "run_id") == [
                "dawn",
                "failed",
                "unlisted",
            ]


def test_reset_clears_all_tables_except_synced_location_dimension(spark, warehouse):
    publish_tables(
        warehouse,
        {RUNS: [run()], STAGING: [hour(0), hour(1, None)], LOCATIONS: [location("a")]},
    )
    warehouse.publish(*draft_marts(warehouse))
    for _ in range(2):
        upkeep.reset(warehouse, create_df(LOCATIONS, [location("b")]))
        assert get_row_counts(warehouse) == {LOCATIONS.name: 2}
        assert values(warehouse.read(LOCATIONS), "location_id", "is_active") == [
            ("a", False),
            ("b", True),
        ]
    assert warehouse.read(tables.UNSCORED_HOURS).isEmpty()
    assert spark.table(LATEST_VIEWS[DAILY]).isEmpty()


def test_import_rejects_duplicate_keys_but_allows_orphaned_foreign_keys(warehouse):
    source_tables = {
        RUNS: create_df(RUNS, [run()]),
        STAGING: create_df(STAGING, [hour(0, 1), hour(0, 2)]),
    }
    with pytest.raises(ConstraintError, match="weather_hourly_raw refused: key_unique"):
        upkeep.import_tables(warehouse, source_tables)
    assert not warehouse.folder.exists("")
    upkeep.import_tables(
        warehouse,
        source_tables
        | {
            STAGING: create_df(STAGING, [hour(run_id="unknown", location_id="unknown")])
        },
    )
    assert get_row_counts(warehouse) == {RUNS.name: 1, STAGING.name: 1}


def test_storage_stays_bounded_over_rebuilds_and_resets(spark, warehouse):
    sizes = []
    locations_df = create_df(LOCATIONS, [location()])
    for _ in range(2):
        upkeep.reset(warehouse, locations_df)
        publish_tables(warehouse, {RUNS: [run()], STAGING: [hour()]})
        transform(warehouse, locations_df)
        warehouse.reclaim()
        sizes.append(
            [
                warehouse.stored_size(table)
                for table in (STAGING, LOCATIONS, *tables.MARTS)
            ]
        )
    assert sizes[0] == sizes[1] and {row_count for row_count, _ in sizes[1]} == {1}
    assert warehouse.unused_folders() == [] and warehouse.reclaim() == 0
    assert spark.table(LATEST_VIEWS[DAILY]).count() == 1
