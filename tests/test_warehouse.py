"""Tests for atomic multi-table commits, partition-level writes and concurrent warehouse access."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from spotheat import Inputs, Warehouse
from spotheat.errors import ConcurrentUpdate, SchemaError
from spotheat.sources.files import Folder
from spotheat.sources.warehouse import MAX_APPENDED_FOLDERS
from spotheat.tables import ARCHIVE, LOCATIONS, RUNS, STAGING, TEXT, optional
from tests.rows import (
    create_df,
    hour,
    location,
    reopen_warehouse,
    run,
    publish_tables,
    values,
    write_inputs,
)


def staged(*run_ids, **overrides):
    return create_df(STAGING, [hour(run_id=run_id, **overrides) for run_id in run_ids])


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.read(STAGING)
    assert df.isEmpty()
    assert df.schema == STAGING.schema.toNullable()


def test_drafts_become_visible_atomically_on_publish(warehouse):
    drafts = [
        warehouse.replace(RUNS, create_df(RUNS, [run()])),
        warehouse.replace(STAGING, staged("r1")),
    ]
    stale_reader = reopen_warehouse(warehouse)
    assert warehouse.preview(*drafts).read(STAGING).count() == 1
    assert warehouse.read(STAGING).isEmpty()

    warehouse.publish(*drafts)
    assert [stale_reader.read(table).count() for table in (RUNS, STAGING)] == [0, 0]
    stale_reader.refresh()
    assert [stale_reader.read(table).count() for table in (RUNS, STAGING)] == [1, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse):
    publish_tables(warehouse, {STAGING: [hour(temperature=1)]})
    snapshot_df = warehouse.read(STAGING)
    publish_tables(warehouse, {STAGING: [hour(temperature=2)]})
    assert values(snapshot_df, "temperature_c") == [1]
    assert values(warehouse.read(STAGING), "temperature_c") == [2]
    (unused_folder,) = warehouse.unused_folders(STAGING)
    assert unused_folder in snapshot_df.inputFiles()[0]


def test_replace_rewrites_only_specified_partitions(warehouse):
    warehouse.publish(warehouse.replace(STAGING, staged("kept", "changed", "emptied")))
    folders_before = warehouse.folders(STAGING)
    warehouse.publish(
        warehouse.replace(
            STAGING, staged("changed", temperature=0), ["changed", "emptied"]
        )
    )
    assert values(warehouse.read(STAGING), "run_id", "temperature_c") == [
        ("changed", 0),
        ("kept", 10),
    ]
    assert warehouse.folders(STAGING)["kept"] == folders_before["kept"]
    assert (
        warehouse.unused_folders(STAGING)
        == folders_before["changed"] + folders_before["emptied"]
    )


@pytest.mark.parametrize(
    "run_id", ["", "007", "1e3", "2026-01-15", "a/b=c", "50% [x] {y}*", "it's", " "]
)
def test_partition_pruning_supports_arbitrary_run_ids(warehouse, run_id):
    warehouse.publish(warehouse.replace(STAGING, staged(run_id, "other")))
    partition_df = reopen_warehouse(warehouse).read(STAGING, [run_id])
    assert values(partition_df, "run_id") == [run_id]
    assert len(partition_df.inputFiles()) == 1


def test_append_and_merge_on_table_partitioned_by_month(warehouse):
    warehouse.publish(
        warehouse.append(ARCHIVE, create_df(STAGING, [hour(0, 1), hour(1000, 2)]))
    )
    warehouse.publish(warehouse.append(ARCHIVE, create_df(STAGING, [hour(1, 3)])))
    merge_draft = warehouse.merge(ARCHIVE, create_df(STAGING, [hour(1, 4), hour(2, 5)]))
    warehouse.publish(merge_draft)
    assert merge_draft.changed_partitions == ["2026-01"]
    assert values(warehouse.read(ARCHIVE, ["2026-01"]), "temperature_c") == [1, 4, 5]
    assert values(warehouse.read(ARCHIVE, ["2026-02"]), "temperature_c") == [2]


def test_first_write_imports_all_initial_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), initial={STAGING: staged("r1", "r2")})
    assert values(warehouse.read(STAGING, ["r2"]), "run_id") == ["r2"]
    warehouse.publish(warehouse.replace(STAGING, staged("r2", temperature=0), ["r2"]))
    assert values(
        reopen_warehouse(warehouse).read(STAGING), "run_id", "temperature_c"
    ) == [("r1", 10), ("r2", 0)]


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(warehouse):
    publish_tables(warehouse, {STAGING: [hour()]})
    with pytest.raises(Exception, match="source_url must not be null"):
        publish_tables(warehouse, {STAGING: [hour(source_url=None)]})
    assert reopen_warehouse(warehouse).read(STAGING).count() == 1


def test_concurrent_writers_conflict_only_on_same_table(warehouse):
    other_writer = reopen_warehouse(warehouse)
    conflicting_draft = other_writer.replace(STAGING, staged("theirs"))
    independent_draft = other_writer.replace(RUNS, create_df(RUNS, [run()]))
    warehouse.publish(warehouse.replace(STAGING, staged("ours")))
    with pytest.raises(ConcurrentUpdate):
        other_writer.publish(conflicting_draft)
    other_writer.publish(independent_draft)
    assert [
        values(reopen_warehouse(warehouse).read(table), "run_id")
        for table in (STAGING, RUNS)
    ] == [["ours"], ["r1"]]


def test_reopened_warehouse_loads_latest_commit(warehouse):
    for batch_id in range(11):
        warehouse.publish(progress={"stream": batch_id})
        assert reopen_warehouse(warehouse).progress("stream") == batch_id


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "Küte")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "other")
    assert folder.read_text("note") == "Küte"


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(KeyError), Folder.temporary(spark, "test") as folder:
        folder.create_text("note", "")
        raise KeyError
    assert not folder.exists("")


def test_inputs_with_mismatched_schema_are_rejected(spark, tmp_path):
    mismatched_table = replace(
        RUNS, fields=[optional("run_id", TEXT), optional("forecast_days", TEXT)]
    )
    write_inputs(tmp_path, {mismatched_table: [{"run_id": "r1", "forecast_days": "2"}]})
    with pytest.raises(
        SchemaError,
        match="fetched_at is missing.*forecast_days is string, expected int",
    ):
        Inputs(spark, str(tmp_path)).read_checked(RUNS)


def test_inputs_missing_nullable_columns_are_accepted(spark, tmp_path):
    legacy_table = replace(
        LOCATIONS, fields=[field for field in LOCATIONS.fields if not field.nullable]
    )
    write_inputs(tmp_path, {legacy_table: [location()]})
    assert values(
        Inputs(spark, str(tmp_path)).read_checked(LOCATIONS), "location_id", "county"
    ) == [("a", None)]


def test_reclaim_preserves_retained_commits_drafts_and_other_writers_files(warehouse):
    publish_tables(reopen_warehouse(warehouse), {STAGING: [hour(temperature=0)]})
    warehouse.refresh()
    snapshots = [warehouse.read(STAGING)]
    for temperature in (1, 2, 3):
        publish_tables(warehouse, {STAGING: [hour(temperature=temperature)]})
        snapshots.append(warehouse.read(STAGING))
    pending_draft = warehouse.replace(RUNS, create_df(RUNS, [run()]))

    assert reopen_warehouse(warehouse).reclaim() == 0
    assert [warehouse.reclaim(retain=2) for _ in range(2)] == [1, 0]
    assert warehouse.stored_size(STAGING)[0] == 3
    assert [values(snapshots[version], "temperature_c") for version in (0, 2, 3)] == [
        [0],
        [2],
        [3],
    ]
    warehouse.publish(pending_draft)
    assert warehouse.read(RUNS).count() == 1
    (other_writer_folder,) = warehouse.unused_folders(retain=3)
    assert other_writer_folder in snapshots[0].inputFiles()[0]


def test_folder_discard_rejects_paths_it_did_not_generate(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.make("theirs")
    for name, subpath in (("theirs", ""), (folder.fresh_name("own"), "../theirs")):
        with pytest.raises(PermissionError):
            folder.discard(name, subpath)
    assert folder.exists("theirs")


def test_appended_folders_are_compacted(warehouse):
    folder_counts = []
    for time in range(MAX_APPENDED_FOLDERS + 2):
        warehouse.publish(warehouse.append(ARCHIVE, create_df(STAGING, [hour(time)])))
        folder_counts.append(len(warehouse.folders(ARCHIVE)["2026-01"]))
    assert folder_counts == [*range(1, MAX_APPENDED_FOLDERS + 1), 1, 2]
    assert warehouse.read(ARCHIVE).count() == len(folder_counts)


def test_write_splits_only_skewed_partitions_across_tasks(spark, warehouse, settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    keys_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 1000 = 0, 'small', 'hot') AS run_id", "id AS location_id"
    )
    default_columns = {
        name: lit(value)
        for name, value in hour().items()
        if name not in keys_df.columns
    }
    warehouse.publish(warehouse.replace(STAGING, keys_df.withColumns(default_columns)))
    assert len(warehouse.read(STAGING, ["hot"]).inputFiles()) >= 8
    assert len(warehouse.read(STAGING, ["small"]).inputFiles()) == 1
