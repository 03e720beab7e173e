"""Maintenance queries that create, prune, clean up and reset a warehouse, then report its contents."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spotheat import tables
from spotheat.jobs import upkeep
from spotheat.jobs.archive import prune_staging
from spotheat.jobs.transform import (
    LATEST_VIEWS,
    define_latest_views,
    draft_marts,
    transform,
)
from spotheat.operators.locations import filter_active
from spotheat.plans.common import (
    reopen_warehouse,
    bootstrap_warehouse,
    warn_if_checks_failed,
    with_totals,
)
from spotheat.sources import names
from spotheat.sources.inputs import Inputs


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables and import the existing history. Table creation is idempotent."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    upkeep.create_tables(warehouse)
    upkeep.import_tables(
        warehouse,
        {table: inputs.read_checked(table) for table in upkeep.HISTORY_TABLES},
    )
    upkeep.create_tables(warehouse)
    return upkeep.get_table_stats(warehouse)


def prune_superseded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but open runs and each day's latest successful run; count retained and archived rows per run."""
    warehouse = Inputs(spark, data_dir).working_copy(tables.RUNS, tables.STAGING)
    retention_decisions = prune_staging(warehouse)
    tables_to_count = {"kept_rows": tables.STAGING, "archived_rows": tables.ARCHIVE}
    return with_totals(
        retention_decisions,
        {
            name: (warehouse.read(table), count("*"))
            for name, table in tables_to_count.items()
        },
    )


def _summarize_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a single-row summary of a table or view."""
    df = spark.sql(f"SELECT * FROM {name}")
    price = next(
        (
            col(column)
            for column in ("price_eur_mwh", "avg_price_eur_mwh")
            if column in df.columns
        ),
        lit(None),
    )
    return df.agg(
        lit(name).alias("object_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        F.max("run_id" if name in names.VIEWS else lit(None).cast("string")).alias(
            "run_id"
        ),
        F.sum(price).cast("double").alias("price_sum"),
    )
