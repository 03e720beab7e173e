"""Tests for warehouse file compression and compaction."""

from __future__ import annotations

from spotheat.tables import STAGING
from tests.physical import get_compression_codecs
from tests.rows import create_df, hour, publish_tables, values


def test_warehouse_tables_use_zstd_compression(warehouse):
    hourly_rows = [hour(time) for time in range(3)]
    publish_tables(warehouse, {STAGING: hourly_rows})
    assert get_compression_codecs(warehouse.read(STAGING).inputFiles()) == {"ZSTD"}
    assert values(warehouse.read(STAGING)) == values(create_df(STAGING, hourly_rows))


def test_append_compacts_only_small_directories(warehouse, monkeypatch):
    monkeypatch.setattr("spotheat.sources.warehouse.MAX_APPENDED_FOLDERS", 2)
    monkeypatch.setattr(
        "spotheat.sources.warehouse.SMALL_FOLDER_BYTES", 10_000, raising=False
    )
    initial_rows = [hour(time, price=time) for time in range(10_000)]
    appended_rows = [hour(location_id=key) for key in "bcd"]
    publish_tables(warehouse, {STAGING: initial_rows})
    (large_dir,) = warehouse.folders(STAGING)["r1"]
    for row in appended_rows:
        warehouse.publish(warehouse.append(STAGING, create_df(STAGING, [row])))
    first_dir, _ = warehouse.folders(STAGING)["r1"]
    assert first_dir == large_dir
    assert values(warehouse.read(STAGING)) == values(
        create_df(STAGING, initial_rows + appended_rows)
    )
