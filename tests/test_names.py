"""Tests for catalog tables and views queried from another Spark session."""

from __future__ import annotations

import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from spotheat import Warehouse, tables
from spotheat.errors import DataWarning, JobError
from spotheat.jobs import upkeep
from spotheat.jobs.loads import Load
from spotheat.jobs.transform import draft_marts
from spotheat.sources.names import (
    ALL_NAMES,
    LATEST_VIEW_BY_TABLE,
    LATEST_RUN_VIEW,
    register_tables,
)
from spotheat.tables import DAILY, LOCATIONS, RUNS, STAGING
from tests.rows import (
    create_df,
    hour,
    location,
    reopen_warehouse,
    run,
    publish_tables,
    values,
)


@pytest.fixture
def prefix() -> str:
    return f"t{uuid.uuid4().hex}_"


@pytest.fixture
def named(spark, prefix):
    """Return a function that reads a table or view from one separate session that never refreshes its metadata."""
    reader_session = spark.newSession()
    return lambda name: reader_session.sql(f"SELECT * FROM {prefix}{name}")


def test_registered_tables_are_readable_before_first_load(
    spark, warehouse, prefix, named
):
    assert register_tables(warehouse, prefix) == [prefix + name for name in ALL_NAMES]
    source_tables = [*tables.CORE_TABLES, RUNS, *tables.MARTS]
    assert [named(name).dtypes for name in ALL_NAMES] == [
        warehouse.read(table).dtypes for table in source_tables
    ]
    assert all(named(name).isEmpty() for name in ALL_NAMES)
    listings = (
        spark.sql(f"SHOW TABLES IN {prefix}{database}")
        for database in ("staging", "mart", "quality")
    )
    assert sum(listing.filter("NOT isTemporary").count() for listing in listings) == 11


def test_catalog_syncs_automatically_when_jobs_publish(warehouse, prefix, named):
    staging_rows = [hour(run_id="r1"), hour(run_id="r2")]
    publish_tables(
        warehouse,
        {
            RUNS: [run("r1"), run("r2", 1, "running")],
            STAGING: staging_rows,
            LOCATIONS: [location()],
        },
    )
    for _ in range(2):
        register_tables(reopen_warehouse(warehouse), prefix)
    assert values(named(STAGING.name)) == values(warehouse.read(STAGING))
    assert set(named(STAGING.name).inputFiles()) == set(
        warehouse.read(STAGING).inputFiles()
    )

    writer = reopen_warehouse(warehouse)
    writer.publish(*draft_marts(writer))
    assert [
        values(named(view), "run_id")
        for view in (LATEST_RUN_VIEW, *LATEST_VIEW_BY_TABLE.values())
    ] == [["r1"]] * 4
    with Load(reopen_warehouse(warehouse)) as load:
        load.claim()
        load.close(create_df(RUNS, [run("r2")]))
    # The older run's files are deliberately corrupted, so opening them would fail the query.
    for file in Path(writer.folders(DAILY)["r1"][0]).glob("*.parquet"):
        file.write_text("not Parquet")
    assert values(named(LATEST_VIEW_BY_TABLE[DAILY])) == values(
        writer.read(DAILY, ["r2"])
    )

    upkeep.reset(reopen_warehouse(warehouse), create_df(LOCATIONS, [location()]))
    assert [name for name in ALL_NAMES if not named(name).isEmpty()] == [LOCATIONS.name]


def test_reader_sees_only_committed_snapshots(warehouse, prefix, named):
    register_tables(warehouse, prefix)
    publish_tables(warehouse, {STAGING: [hour(temperature=1)]})
    snapshot_df = named(STAGING.name)
    draft = warehouse.replace(STAGING, create_df(STAGING, [hour(temperature=2)]))
    warehouse.publish()
    assert values(named(STAGING.name), "temperature_c") == [1]
    warehouse.publish(draft)
    assert [
        values(df, "temperature_c") for df in (snapshot_df, named(STAGING.name))
    ] == [[1], [2]]
    assert warehouse.reclaim() == 1 and values(
        named(STAGING.name), "temperature_c"
    ) == [2]


def test_catalog_drops_expired_partitions_without_deleting_files(
    spark, warehouse, prefix, named, monkeypatch
):
    monkeypatch.setattr("spotheat.sources.names._TOLERATED_PARTITIONS", 0)
    monkeypatch.setattr("spotheat.sources.names.RETAINED_COMMITS", 2)
    register_tables(warehouse, prefix)
    for version in range(4):
        snapshots = named(STAGING.name), named(RUNS.name)
        staging_rows = [
            hour(temperature=version, run_id=run_id) for run_id in ("", "it's a/b=50%ü")
        ]
        publish_tables(
            warehouse, {STAGING: staging_rows, RUNS: [run(forecast_days=version)]}
        )

    assert (
        values(snapshots[0], "temperature_c"),
        values(snapshots[1], "forecast_days"),
    ) == ([2, 2], [2])
    assert (
        values(named(STAGING.name), "temperature_c"),
        values(named(LATEST_RUN_VIEW), "forecast_days"),
    ) == ([3, 3], [3])
    external_tables = values(
        spark.sql(f"SHOW TABLES IN {prefix}warehouse_files").filter("NOT isTemporary"),
        "tableName",
    )
    assert (
        sum(
            len(spark.sql(f"SHOW PARTITIONS {prefix}warehouse_files.{name}").collect())
            for name in external_tables
        )
        == 6
    )
    assert [warehouse.stored_size(table)[0] for table in (STAGING, RUNS)] == [8, 4]


def test_catalog_handles_special_characters_in_run_ids_and_paths(
    spark, tmp_path, prefix, named
):
    run_ids = [
        "",
        "007",
        "a/b=c",
        "50% [x] {y}*",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "küte",
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/it's here", buckets=2)
    register_tables(warehouse, prefix)
    for time in (0, 1):
        staging_rows = [
            hour(time, run_id=run_id, location_id=key)
            for run_id in run_ids
            for key in "abc"
        ]
        warehouse.publish(warehouse.append(STAGING, create_df(STAGING, staging_rows)))
    assert values(named(STAGING.name), "run_id") == sorted(run_ids * 6)


def test_reassigning_prefix_to_another_warehouse_requires_replace(
    spark, warehouse, tmp_path, prefix, named
):
    other_warehouse = Warehouse(spark, f"{tmp_path}/other")
    publish_tables(other_warehouse, {RUNS: [run("theirs")]})
    register_tables(warehouse, prefix)
    with pytest.raises(JobError, match="already show"):
        register_tables(other_warehouse, prefix)
    with pytest.raises(JobError, match="A prefix consists"):
        register_tables(other_warehouse, "a.b")
    register_tables(other_warehouse, prefix, replace=True)
    publish_tables(warehouse, {RUNS: [run("ours")]})
    assert values(named(LATEST_RUN_VIEW), "run_id") == ["theirs"]


def test_catalog_sync_failure_warns_and_recovers_on_next_publish(
    warehouse, prefix, named, monkeypatch
):
    register_tables(warehouse, prefix)
    with monkeypatch.context() as patch, pytest.warns(
        DataWarning, match="still shows an earlier state"
    ):
        patch.setattr(
            "spotheat.sources.names._Names._define_view",
            Mock(side_effect=PySparkException("down")),
        )
        publish_tables(warehouse, {RUNS: [run()]})
    assert named(RUNS.name).isEmpty()
    warehouse.publish()
    assert values(named(RUNS.name), "run_id") == ["r1"]
