"""Data quality audits that identify the runs, rows and locations behind failed checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    hour,
    inline,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from spotheat.functions.clock import (
    HOUR_SECONDS,
    to_local_time,
    to_local_date,
    local_to_epoch_seconds,
)
from spotheat.functions.labels import concat_matching_labels
from spotheat.functions.money import sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.locations import filter_active
from spotheat.operators.marts import with_date
from spotheat.operators.scaling import broadcast_if_small, checkpoint
from spotheat.tables import DAY_KEY, HOUR_KEY, RUN_HOUR


def count_rows_by_step(
    staging: DataFrame, runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count each run's rows at every pipeline step from staging to the daily mart."""
    has_price = col("price_eur_mwh").isNotNull()
    is_known = col("is_known")
    daily_counts = (
        with_date(staging)
        .groupBy(DAY_KEY)
        .agg(
            count("*").alias("staged"),
            count_if(has_price).alias("priced"),
            count_if(has_price & col("temperature_c").isNotNull()).alias("usable"),
        )
    )
    run_counts = checkpoint(
        daily_counts.join(
            _flag_keys(locations, "location_id", "is_known"), "location_id", "left"
        )
        .groupBy("run_id")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum("priced").alias("priced_rows"),
            sum_where(is_known, "priced").alias("fact_rows"),
            sum_where(is_known, "usable").alias("hourly_rows"),
            count_if(is_known & (col("usable") > 0)).alias("daily_rows"),
        )
    )
    return (
        runs.select("run_id")
        .join(run_counts, "run_id", "full")
        .fillna(0)
        .withColumns(
            {
                "all_daily_rows": coalesce(
                    run_counts.agg(F.sum("daily_rows")).scalar(), lit(0)
                ),
                "is_latest": coalesce(
                    ledger.belongs_to_run(ledger.get_latest_run(runs)), lit(False)
                ),
            }
        )
    )


def quality_by_run(
    staging: DataFrame,
    runs: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the five staging checks for every run in the ledger, as of each run's start time."""
    non_empty_conditions = {
        "staged_rows": lit(True),
        "priced_rows": col("price_eur_mwh").isNotNull(),
        "future_rows": col("forecast_time") > col("started"),
    }
    conditions = {
        **non_empty_conditions,
        "bad_temperature_rows": col("temperature_c").isNull() | ~rules.plausible(),
    }
    active_locations = filter_active(locations)
    run_counts = (
        staging.join(
            runs.select("run_id", to_local_time("fetched_at").alias("started")),
            "run_id",
        )
        .groupBy("run_id", "location_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .join(
            _flag_keys(active_locations, "location_id", "in_service"),
            "location_id",
            "left",
        )
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count("in_service").alias("covered"),
        )
    )
    failures = [
        *(col(name) == 0 for name in non_empty_conditions),
        col("bad_temperature_rows") > 0,
        col("missing_locations") > 0,
    ]
    return (
        runs.select("run_id", "status")
        .join(run_counts, "run_id", "left")
        .fillna(0)
        .withColumn(
            "missing_locations",
            active_locations.agg(count("*")).scalar() - col("covered"),
        )
        .withColumn("failed_checks", sum(failure.cast("int") for failure in failures))
        .drop("covered")
    )


def flagged_hours(
    staging: DataFrame,
    runs: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the staged rows that fail validation, with all their columns and failure ``reasons``.

    ``blocks_scoring`` flags the priced rows that must be excluded from the hourly mart.
    """
    violations = {
        "unknown_run": col("in_ledger").isNull(),
        "unknown_location": col("is_known").isNull(),
        "bad_coordinates": ~rules.in_region(),
        "null_temperature": col("temperature_c").isNull(),
        "implausible_temperature": ~rules.plausible(),
    }
    is_unscorable = violations["unknown_location"] | violations["null_temperature"]
    return (
        staging.join(_flag_keys(runs, "run_id", "in_ledger"), "run_id", "left")
        .join(_flag_keys(locations, "location_id", "is_known"), "location_id", "left")
        .select(
            *staging.columns,
            concat_matching_labels(violations).alias("reasons"),
            (col("price_eur_mwh").isNotNull() & is_unscorable).alias("blocks_scoring"),
        )
        .filter(col("reasons") != "")
    )


def missing_locations(
    staging: DataFrame, runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return active locations missing from the latest run, with the last successful run that loaded each."""
    last_loads = (
        staging.select("run_id", "location_id")
        .distinct()
        .join(ledger.get_successful_runs(runs), "run_id")
        .groupBy("location_id")
        .agg(F.max(struct("fetched_at", "run_id")).alias("last"))
        .select("location_id", "last.*")
    )
    in_latest_run = coalesce(
        ledger.belongs_to_run(ledger.get_latest_run(runs)), lit(False)
    )
    return (
        filter_active(locations)
        .join(last_loads, "location_id", "left")
        .filter(~in_latest_run)
        .select(
            "location_id",
            "location_name",
            "county",
            col("run_id").alias("last_run_id"),
            col("fetched_at").alias("last_fetched_at"),
        )
    )


def find_hour_gaps(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find gaps in the hourly series of each run and location, using elapsed time to account for DST.

    Timestamps are collected into one array per day before the shuffle, and the next day's first timestamp
    is appended. Only the few arrays that are not contiguous hourly sequences are exploded.
    """
    times = col("times")
    first_time = element_at(times, 1)
    last_time = element_at(times, -1)
    series_window = Window.partitionBy("location_id", "run_id").orderBy("forecast_date")

    def elapsed_hours(start: Column, end: Column) -> Column:
        return (
            local_to_epoch_seconds(end, rules.time_zone)
            - local_to_epoch_seconds(start, rules.time_zone)
        ) / HOUR_SECONDS

    is_contiguous = (elapsed_hours(first_time, last_time) == size(times) - 1) & (
        times == sequence(first_time, last_time, expr("INTERVAL 1 HOUR"))
    )
    adjacent_pairs = arrays_zip(
        times.alias("last_before"), F.slice(times, 2, size(times)).alias("first_after")
    )
    return (
        with_date(staging)
        .groupBy("location_id", "run_id", "forecast_date")
        .agg(sort_array(collect_list("forecast_time")).alias("times"))
        .withColumn("next_day", lead(array(first_time)).over(series_window))
        .withColumn("times", coalesce(concat(times, "next_day"), times))
        .filter(~is_contiguous)
        .select("run_id", "location_id", inline(adjacent_pairs))
        .withColumn(
            "missing_hours",
            ceil(elapsed_hours(col("last_before"), col("first_after"))) - 1,
        )
        .filter(col("missing_hours") > 0)
    )


def compute_price_coverage(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of staged hours that have a price, by UTC fetch hour and lead time in days."""
    daily_counts = (
        with_date(staging)
        .groupBy("run_id", "forecast_date")
        .agg(
            count("*").alias("staged"),
            count("price_eur_mwh").alias("priced"),
            count_if(col("price_eur_mwh").isNull() & rules.acts()).alias("lost"),
        )
    )
    return (
        daily_counts.join(ledger.get_successful_runs(runs), "run_id")
        .groupBy(
            hour(to_local_time("fetched_at")).alias("fetch_hour"),
            datediff("forecast_date", to_local_date("fetched_at")).alias("lead_days"),
        )
        .agg(
            # A run has one date per lead time, so the row count equals the run count.
            count("*").alias("runs"),
            F.sum("staged").alias("staged_rows"),
            F.sum("priced").alias("priced_rows"),
            (F.sum("priced") / F.sum("staged")).alias("priced_share"),
            F.sum("lost").alias("lost_action_hours"),
        )
    )


def build_attribute_history(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's name and coordinates from staged rows.

    Each window partition has one row per run, so its size is bounded by the number of runs in the ledger.
    """
    attribute_cols = ["location_name", "latitude", "longitude"]
    run_attributes = (
        staging.groupBy("run_id", "location_id", *attribute_cols)
        .agg(F.min("forecast_time").alias("first_hour"))
        .groupBy("run_id", "location_id")
        .agg(min_by(struct(*attribute_cols), "first_hour").alias("values"))
        .join(runs.select("run_id", "fetched_at"), "run_id")
    )
    run_window = Window.partitionBy("location_id").orderBy("fetched_at", "run_id")
    has_changed = ~col("values").eqNullSafe(lag("values").over(run_window))
    versions = (
        run_attributes.withColumn(
            "version", count_if(has_changed).over(run_window).cast("int")
        )
        .groupBy("location_id", "version", "values")
        .agg(count("*").alias("runs"), F.min("fetched_at").alias("valid_from"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("location_id").orderBy("version")
    )
    return versions.select(
        "location_id",
        "version",
        "values.*",
        "runs",
        "valid_from",
        valid_to.alias("valid_to"),
    )


def find_peer_outliers(
    staging: DataFrame,
    max_deviation_c: int = 12,
    min_peers: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find plausible temperatures more than ``max_deviation_c`` from the exact median of their run and hour.

    Each group spans all locations, so the median is computed from a histogram to avoid collecting its rows.
    The histogram has at most one bin per 0.01 degrees, regardless of the number of locations.
    """
    readings = staging.filter(rules.plausible()).select(*HOUR_KEY, "temperature_c")
    temperature = col("temperature_c")
    cumulative_count = col("so_far")
    peer_count = col("peers")
    cumulative_window = Window.partitionBy(RUN_HOUR).orderBy("temperature_c")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = F.min(when(cumulative_count * 2 >= peer_count, temperature))
    upper_median = F.min(when(cumulative_count * 2 > peer_count, temperature))
    medians = (
        readings.groupBy(*RUN_HOUR, "temperature_c")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(cumulative_window),
                "peers": F.sum("count").over(full_window),
            }
        )
        .filter(peer_count >= min_peers)
        .groupBy(*RUN_HOUR, "peers")
        .agg(
            ((lower_median + upper_median) * lit(Decimal("0.5"))).alias("median_temp_c")
        )
    )
    return (
        readings.join(broadcast_if_small(medians), RUN_HOUR)
        .withColumn("deviation_c", temperature - col("median_temp_c"))
        .filter(F.abs("deviation_c") > max_deviation_c)
        .select(*HOUR_KEY, "temperature_c", "peers", "median_temp_c", "deviation_c")
    )


def _flag_keys(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Select ``key_col`` with ``flag_col`` set to true. After a left join, unmatched rows have a null flag."""
    return df.select(key_col, lit(True).alias(flag_col))
