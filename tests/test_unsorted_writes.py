"""Tests that partitioned writes skip the sort step, which could spill to disk."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from spotheat import Warehouse
from spotheat.tables import STAGING
from tests.rows import hour


def create_hourly_df(session, num_rows=1):
    df = session.range(0, num_rows, 1, 1).withColumns(
        {name: lit(value) for name, value in hour().items()}
    )
    return df.withColumn("location_id", col("id").cast("string")).drop("id")


def sorts_partitioned_writes(session, table_path) -> bool:
    session.sql(
        f"CREATE TABLE probe (id LONG, part LONG) USING parquet PARTITIONED BY (part) LOCATION '{table_path}'"
    )
    try:
        return (
            "Sort"
            in session.sql(
                "EXPLAIN INSERT INTO probe SELECT id, id % 2 FROM range(4)"
            ).first()[0]
        )
    finally:
        session.sql("DROP TABLE probe")


def test_warehouse_writes_skip_sort_and_limit_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spotheat.sources.warehouse.ROWS_PER_FILE", 10)
    session = spark.newSession()
    assert sorts_partitioned_writes(session, tmp_path / "probe")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    warehouse.publish(warehouse.replace(STAGING, create_hourly_df(session, 25)))
    assert not sorts_partitioned_writes(session, tmp_path / "probe")
    assert (
        len(warehouse.read(STAGING).inputFiles()) == 3
        and warehouse.read(STAGING).count() == 25
    )
