"""Warehouse maintenance: create, import, migrate, vacuum and reset tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from spotheat import tables
from spotheat.jobs import loads
from spotheat.jobs.locations import sync_locations
from spotheat.jobs.transform import define_latest_views
from spotheat.operators.constraints import require_constraints
from spotheat.session import run_concurrently
from spotheat.sources.database import Database
from spotheat.sources.warehouse import Draft, Warehouse
from spotheat.tables import Table

HISTORY_TABLES = (tables.RUNS, tables.STAGING, tables.LOCATIONS)


def create_tables(warehouse: Warehouse) -> None:
    """Create any of the seven core tables that are missing and register the latest-run views."""
    missing = [table for table in tables.CORE_TABLES if not warehouse.has(table)]
    warehouse.publish(
        *_draft_all(warehouse, {table: warehouse.read(table) for table in missing})
    )
    define_latest_views(warehouse)


def import_tables(warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame]) -> None:
    """Import existing tables unchanged, skipping any target table that already has rows.

    Nothing is written if any table has a duplicate key or a missing required value. Foreign keys are not
    enforced. After the hours are stored, each run's state is recorded as its initial event.
    """
    to_import = {
        table: df for table, df in table_dfs.items() if warehouse.read(table).isEmpty()
    }
    _require_constraints(warehouse, to_import)
    warehouse.publish(*_draft_all(warehouse, to_import))
    loads.record(warehouse)


def import_database(
    warehouse: Warehouse,
    database: Database,
    targets: Sequence[Table] = (*HISTORY_TABLES, *tables.MARTS),
) -> None:
    """Import the ledger, staging, dimension and marts from a relational database with no active writers.

    The source partitions are already balanced and clustered by run, so each is read once and written without
    repartitioning. Keys are then validated on the drafts before publishing.
    """
    missing = [table for table in targets if warehouse.read(table).isEmpty()]
    drafts = _draft_all(
        warehouse,
        {table: database.read(warehouse.spark, table) for table in missing},
        clustered=True,
    )
    _require_constraints(
        warehouse, {table: warehouse.preview(*drafts).read(table) for table in missing}
    )
    warehouse.publish(*drafts)
    loads.record(warehouse)


def migrate(warehouse: Warehouse, table: Table) -> list[str]:
    """Rewrite partitions with files that predate an added column, and return their labels.

    Added columns are filled with typed nulls; nothing is recomputed. ``Warehouse.read`` already does this on
    read, so the rewrite is only needed for external tools that infer the schema from the files.
    """
    outdated = _find_outdated_partitions(warehouse, table)
    if outdated:
        warehouse.publish(
            warehouse.replace(table, warehouse.read(table, outdated), outdated)
        )
    return outdated


def reclaim_space(
    warehouse: Warehouse, report_tables: Sequence[Table], retain: int = 1
) -> DataFrame:
    """Run ``Warehouse.reclaim`` and return the measured storage usage of ``report_tables`` before and after."""

    def measure_sizes() -> list[tuple[int, int]]:
        return run_concurrently(
            warehouse.spark,
            *(partial(warehouse.stored_size, table) for table in report_tables),
        )

    sizes_before = measure_sizes()
    warehouse.reclaim(retain)
    sizes = [
        (table.name, rows, before, after)
        for table, (_, before), (rows, after) in zip(
            report_tables, sizes_before, measure_sizes()
        )
    ]
    schema = (
        "table_name string, stored_rows bigint, bytes_before bigint, bytes_after bigint"
    )
    stats = get_table_stats(warehouse, report_tables).drop("column_count")
    return stats.join(warehouse.spark.createDataFrame(sizes, schema), "table_name")


def reset(warehouse: Warehouse, location_list: DataFrame) -> None:
    """Atomically truncate every table except the location dimension, then sync the dimension."""
    warehouse.publish(
        *warehouse.clear(keeping=[tables.LOCATIONS]),
        progress=loads.get_ledger_reset_progress(warehouse),
    )
    sync_locations(warehouse, location_list)
    define_latest_views(warehouse)


def get_table_stats(
    warehouse: Warehouse, report_tables: Sequence[Table] = tables.CORE_TABLES
) -> DataFrame:
    """Return the column and row counts of each table as of the warehouse's current commit."""

    def compute_stats(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(compute_stats, report_tables))


def _find_outdated_partitions(warehouse: Warehouse, table: Table) -> list[str]:
    """Return the partitions with files that are missing a table column. Only one file per version is opened."""

    def parse_version(path: str) -> str:
        return path.rpartition("/version=")[2].partition("/")[0]

    folders = warehouse.folders(table)
    read_parquet = warehouse.spark.read.parquet
    expected_cols = set(table.columns) - {
        table.partitioning and table.partitioning.column
    }
    samples = {
        parse_version(path): path for paths in folders.values() for path in paths
    }
    outdated = {
        version
        for version, path in samples.items()
        if not expected_cols <= set(read_parquet(path).columns)
    }
    return sorted(
        label
        for label, paths in folders.items()
        if outdated.intersection(map(parse_version, paths))
    )


def _require_constraints(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame]
) -> None:
    run_concurrently(
        warehouse.spark,
        *(partial(require_constraints, df, table) for table, df in table_dfs.items()),
    )


def _draft_all(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame], clustered: bool = False
) -> list[Draft]:
    writes = (
        partial(warehouse.replace, table, df, clustered=clustered)
        for table, df in table_dfs.items()
    )
    return run_concurrently(warehouse.spark, *writes)
