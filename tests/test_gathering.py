"""Tests for repartitioning rows before writing them to the warehouse."""

from __future__ import annotations

import re

from pyspark.sql.functions import lit

from spotheat import Warehouse
from spotheat.tables import STAGING
from tests.physical import get_physical_plan
from tests.rows import create_df, hour, values


def test_large_input_is_shuffled_in_batches_without_changing_rows(spark, warehouse):
    keys_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "string(id % 3) AS run_id", "string(id) AS location_id"
    )
    df = keys_df.withColumns(
        {
            name: lit(value)
            for name, value in hour().items()
            if name not in keys_df.columns
        }
    )
    repartitioned_df = warehouse.gathered(STAGING, df)
    (exchange_input,) = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(repartitioned_df)
    )
    assert "source_url" not in exchange_input
    assert (
        repartitioned_df.count() == 60_000 and df.exceptAll(repartitioned_df).isEmpty()
    )


def test_batches_preserve_nulls_duplicates_and_special_partition_values(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr("spotheat.sources.gathering.COMPRESSED_FROM_BYTES", 0)
    monkeypatch.setattr("spotheat.sources.gathering.COMPRESSED_AT_ONCE", 400)
    edge_case_row = hour(1, run_id="pä/r nu") | {
        "temperature_c": None,
        "price_eur_mwh": None,
    }
    df = create_df(
        STAGING,
        [
            hour(),
            edge_case_row,
            hour(),
            edge_case_row,
            *(hour(2, location_id=key) for key in "bcd"),
        ],
    ).coalesce(1)
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    for input_df in (df, df.filter("run_id = 'none'")):
        warehouse.publish(warehouse.replace(STAGING, input_df))
        assert values(warehouse.read(STAGING)) == values(input_df)


def test_task_receives_largest_output_partitions_first(warehouse, monkeypatch):
    monkeypatch.setattr("spotheat.sources.gathering.COMPRESSED_FROM_BYTES", 0)
    df = create_df(
        STAGING,
        [
            hour(time, run_id=f"r{size}")
            for size in range(1, 7)
            for time in range(100 * size)
        ],
    )
    actual_run_ids = [
        row.run_id for row in warehouse.gathered(STAGING, df.coalesce(1)).collect()
    ]
    assert actual_run_ids == values(df, "run_id")[::-1]
