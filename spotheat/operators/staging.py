"""Upsert hourly records into staging.

For existing keys, measures are overwritten (even by nulls) and the original name and coordinates are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from spotheat.functions.labels import concat_matching_labels
from spotheat.operators.scaling import broadcast_if_small
from spotheat.sources.layout import conform_to_schema
from spotheat.tables import HOUR_KEY, SEQUENCED_STAGING, STAGING

IDENTITY_COLUMNS = ["location_name", "latitude", "longitude"]
MEASURE_COLUMNS = ["temperature_c", "price_eur_mwh", "fetched_at", "source_url"]

# Spark sorts on a prefix of the first key column, so leading with run_id would make all rows of a run tie.
_SORT_FRIENDLY_KEY = ["location_id", "forecast_time", "run_id"]


def upsert_hours(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, which must have one row per key, into sequenced staging.

    Each row tracks its first and last sequence numbers, so merging batches from ``compact_corrections``
    is idempotent and order-independent: the result is the same as applying every correction once in
    ``load_seq`` order. Changes without sequence numbers are treated as the latest.
    """
    old, new = (
        conform_to_schema(df, SEQUENCED_STAGING)
        .withColumn("present", lit(True))
        .alias(alias)
        for df, alias in ((existing, "old"), (changes, "new"))
    )
    is_earliest = col("old.present").isNull() | (
        col("new.first_load_seq") < col("old.first_load_seq")
    )
    is_stale = col("new.present").isNull() | (
        col("new.last_load_seq") < col("old.last_load_seq")
    )

    def merge_column(
        name: str, condition: Column, then_alias: str, else_alias: str
    ) -> Column:
        return (
            when(condition, col(f"{then_alias}.{name}"))
            .otherwise(col(f"{else_alias}.{name}"))
            .alias(name)
        )

    return old.join(new, _SORT_FRIENDLY_KEY, "full").select(
        *HOUR_KEY,
        *(
            merge_column(name, is_earliest, "new", "old")
            for name in (*IDENTITY_COLUMNS, "first_load_seq")
        ),
        *(
            merge_column(name, is_stale, "old", "new")
            for name in (*MEASURE_COLUMNS, "last_load_seq")
        ),
    )


def with_stored_identity(hours: DataFrame, existing: DataFrame) -> DataFrame:
    """Apply the stored location name and coordinates to newly loaded ``hours`` whose keys already exist."""
    stored_identity = existing.select(
        *HOUR_KEY, "first_load_seq", struct(*IDENTITY_COLUMNS).alias("first")
    )
    identity_exprs = {
        name: coalesce(f"first.{name}", name) for name in IDENTITY_COLUMNS
    }
    return (
        hours.join(stored_identity, _SORT_FRIENDLY_KEY, "left")
        .withColumns(identity_exprs)
        .drop("first")
    )


def validate_corrections(corrections: DataFrame, runs: DataFrame) -> DataFrame:
    """Add rejection ``reasons`` to corrections (re-fetched hours). Valid rows get an empty string."""
    error_conditions = {
        f"null_{column}": col(column).isNull() for column in STAGING.required_columns
    }
    error_conditions["unknown_run"] = (
        col("run_id").isNotNull() & col("in_ledger").isNull()
    )
    known_runs = runs.select("run_id", lit(True).alias("in_ledger"))
    return corrections.join(known_runs, "run_id", "left").select(
        *corrections.columns, concat_matching_labels(error_conditions).alias("reasons")
    )


def get_rejected_corrections(corrections: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct corrections that fail validation, with their ``reasons``."""
    return (
        validate_corrections(corrections, runs).filter(col("reasons") != "").distinct()
    )


def get_accepted_corrections(corrections: DataFrame, runs: DataFrame) -> DataFrame:
    """Return corrections for known runs that have all required values. Only temperature and price may be null."""
    return corrections.dropna(subset=STAGING.required_columns).join(
        runs, "run_id", "left_semi"
    )


def compact_corrections(accepted: DataFrame) -> DataFrame:
    """Compact corrections to one row per key, with the earliest name and coordinates and the latest measures."""
    earliest = struct(col("load_seq").alias("first_load_seq"), *IDENTITY_COLUMNS)
    latest = struct(col("load_seq").alias("last_load_seq"), *MEASURE_COLUMNS)
    compacted = accepted.groupBy(_SORT_FRIENDLY_KEY).agg(
        F.min(earliest).alias("first"), F.max(latest).alias("last")
    )
    return compacted.select(*HOUR_KEY, "first.*", "last.*")


def correction_outcome() -> Column:
    """Classify the effect of corrections on a sequenced staging row as ``inserted``, ``updated`` or ``kept``."""
    return (
        when(col("first_load_seq").isNotNull(), "inserted")
        .when(col("last_load_seq").isNotNull(), "updated")
        .otherwise("kept")
    )


def find_colliding_keys(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the keys that would be duplicated by appending ``corrections`` to staging.

    ``value_versions`` is 1 when all rows for a key have the same temperature and price. Staged keys are unique,
    so only those also in the batch can collide, and the rest of staging is filtered out before aggregating.
    """
    incoming = corrections.dropna(subset=HOUR_KEY)
    matched_staging = existing.join(
        broadcast_if_small(incoming.select(HOUR_KEY).distinct()), HOUR_KEY, "left_semi"
    )
    return (
        incoming.unionByName(matched_staging, allowMissingColumns=True)
        .groupBy(*HOUR_KEY, "temperature_c", "price_eur_mwh")
        .agg(
            count("*").alias("row_count"),
            bool_or(col("load_seq").isNull()).alias("is_staged"),
            count_distinct("load_seq").alias("deliveries"),
        )
        .groupBy(HOUR_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            bool_or("is_staged").alias("is_staged"),
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("value_versions"),
        )
        .filter(col("row_count") > 1)
    )
