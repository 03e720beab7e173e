"""Not-null, unique-key and foreign-key constraints, validated before a write because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    lit,
    xxhash64,
)

from spotheat.errors import ConstraintError
from spotheat.operators.scaling import broadcast_if_small
from spotheat.tables import STAGING, Table


def aggregate_failure_counts(
    rows: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one ``(constraint_name, failed_rows)`` row per named aggregate, in a single pass over ``rows``."""
    totals = rows.agg(
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "constraint_name", "failed_rows")


def key_counts(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return rows.groupBy(key).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``.

    Hourly keys are pre-aggregated by day into a row count and a bitmask of hours. A day can only contain
    duplicates if it has more rows than set bits, so only those days' keys are shuffled and counted.
    """
    if "forecast_time" in key:
        day_hash = xxhash64(
            *(
                col(name).cast("date") if name == "forecast_time" else name
                for name in key
            )
        )
        distinct_hours = bit_count(bit_or(F.expr("shiftleft(1, hour(forecast_time))")))
        days = rows.groupBy(day_hash.alias("_day")).agg(
            F.count("*").eqNullSafe(distinct_hours).alias("is_clear")
        )
        candidate_days = broadcast_if_small(
            days.filter(~col("is_clear")).select("_day")
        )
        rows = rows.withColumn("_day", day_hash).join(
            candidate_days, "_day", "left_semi"
        )
    return key_counts(rows, key).filter(col("row_count") > 1)


def count_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count the violations in ``rows`` of each constraint on ``table``, reporting 0 for those that pass.

    ``parents`` maps each foreign-key constraint name to a single-column DataFrame of allowed values. The
    uniqueness check counts duplicate keys, not extra rows. Nulls count only against not-null constraints.
    """
    null_counts = {
        f"not_null_{column}": count_if(col(column).isNull())
        for column in table.required_columns
    }
    duplicate_keys = find_duplicate_keys(rows.dropna(subset=table.key), table.key)
    violation_counts = [
        aggregate_failure_counts(rows, null_counts),
        aggregate_failure_counts(duplicate_keys, {"key_unique_in_batch": F.count("*")}),
        *(
            _count_orphans(rows, name, parent)
            for name, parent in (parents or {}).items()
        ),
    ]
    return reduce(DataFrame.union, violation_counts)


def require_constraints(rows: DataFrame, table: Table) -> None:
    """Validate ``rows`` against ``table`` and raise ``ConstraintError`` listing any violated constraints."""
    violations = count_violations(rows, table).filter(col("failed_rows") > 0).collect()
    if violations:
        details = ", ".join(f"{name} ({count})" for name, count in sorted(violations))
        raise ConstraintError(f"{table.name} refused: {details}")


def count_batch_violations(
    batch: DataFrame, staging: DataFrame, runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count an hourly batch's violations of the constraints on staging and its downstream marts."""
    parents = {
        "known_run": runs.select("run_id"),
        "known_location": locations.select("location_id"),
    }
    is_unscorable = col("price_eur_mwh").isNotNull() & col("temperature_c").isNull()
    already_staged = staging.join(
        broadcast_if_small(batch.select(STAGING.key).distinct()),
        STAGING.key,
        "left_semi",
    )
    return (
        count_violations(batch, STAGING, parents)
        .union(
            aggregate_failure_counts(
                batch, {"priced_has_temperature": count_if(is_unscorable)}
            )
        )
        .union(
            aggregate_failure_counts(
                already_staged, {"key_not_yet_staged": F.count("*")}
            )
        )
    )


def _count_orphans(rows: DataFrame, name: str, parent: DataFrame) -> DataFrame:
    """Count rows whose non-null foreign key is missing from ``parent``, pre-aggregating by key to avoid join skew."""
    foreign_key_counts = key_counts(rows.dropna(subset=parent.columns), parent.columns)
    orphan_keys = foreign_key_counts.join(parent, parent.columns, "left_anti")
    return aggregate_failure_counts(
        orphan_keys, {name: coalesce(F.sum("row_count"), lit(0))}
    )
