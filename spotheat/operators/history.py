"""Deduplication and comparison of forecasts across runs.

Every run stores a full forecast, so a location-hour appears in multiple runs. Its *current* value comes from
the latest successful run with a usable row. Totals over time must use only that version to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    floor,
    get,
    grouping_id,
    lit,
    max_by,
    row_number,
    sqrt,
    unix_date,
    when,
)

from spotheat.functions.clock import (
    HOUR_SECONDS,
    to_local_time,
    to_local_date,
    month_of,
)
from spotheat.functions.labels import ALL
from spotheat.functions.money import sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.locations import with_county
from spotheat.operators.marts import aggregate_daily_metrics, filter_usable_hours
from spotheat.tables import CURRENT_SERIES, LOCATION_DAY, LOCATION_HOUR


def get_current_hours(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the current temperature and price of each location-hour, with its number of ``versions``."""
    return (
        _get_hour_versions(staging, ledger.run_order(ledger.get_successful_runs(runs)))
        .groupBy(*LOCATION_DAY, "forecast_time")
        .agg(
            F.max("run_order").alias("run_order"),
            max_by("temperature_c", "run_order").alias("temperature_c"),
            max_by("price_eur_mwh", "run_order").alias("price_eur_mwh"),
            count("*").alias("versions"),
        )
    )


def get_current_days(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the current hours by location and date using ``aggregate_daily_metrics``."""
    return aggregate_daily_metrics(
        get_current_hours(staging, runs), LOCATION_DAY, rules
    )


def get_current_series(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the current hours with their required action and source run."""
    hours = get_current_hours(staging, runs).join(
        ledger.run_order(ledger.get_successful_runs(runs)), "run_order"
    )
    return hours.withColumn("action_needed", rules.action()).select(
        CURRENT_SERIES.columns
    )


def savings_rollup(
    daily_metrics: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum energy, cost and savings from ``get_current_days`` by county and month, with subtotals and a grand total.

    Pre-aggregating by location and month reduces the rows that the cube expands by a factor of about 30.
    """
    metric_cols = ["location_days", "energy_kwh", "rule_based_cost_eur", "savings_eur"]
    monthly_totals = (
        daily_metrics.withColumns(
            {
                "location_days": lit(1),
                "energy_kwh": col("action_hours") * rules.equipment_kw,
            }
        )
        .groupBy("location_id", month_of("forecast_date").alias("month"))
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    grouping_level = get(
        lit(["county_month", "county", "month", "total"]), grouping_id().cast("int")
    )
    return (
        with_county(monthly_totals, locations)
        .cube("county", "month")
        .agg(
            grouping_level.alias("level"),
            count_distinct("location_id").alias("locations"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .fillna(ALL, ["county", "month"])
        .select("level", "county", "month", "locations", *metric_cols)
    )


def compute_demand_trend(daily_metrics: DataFrame) -> DataFrame:
    """Compute day-over-day change, a seven-day rolling mean and cumulative savings from ``get_current_days``.

    Window frames range over calendar days, so a missing day is neither treated as zero nor replaced by an older one.
    """
    date_window = Window.partitionBy("location_id").orderBy("day_number")
    week_window = date_window.rangeBetween(-6, 0)
    previous_day_hours = F.max("action_hours").over(date_window.rangeBetween(-1, -1))
    return daily_metrics.withColumn("day_number", unix_date("forecast_date")).select(
        *LOCATION_DAY,
        "action_hours",
        "savings_eur",
        (col("action_hours") - previous_day_hours).alias("change_hours"),
        count("*").over(week_window).cast("int").alias("days_7"),
        avg("action_hours").over(week_window).alias("mean_action_hours_7"),
        F.sum("savings_eur").over(date_window).alias("savings_to_date_eur"),
    )


def latest_run_changes(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the usable hours added, removed or changed between the previous and latest successful runs."""
    value_exprs = {
        "temperature_c": col("temperature_c"),
        "price_eur_mwh": col("price_eur_mwh"),
    }
    value_exprs["action"] = rules.action()

    def select_run_values(prefix: str, run: DataFrame) -> DataFrame:
        hours = filter_usable_hours(staging.filter(ledger.belongs_to_run(run)))
        return hours.select(
            *LOCATION_HOUR,
            *(expr.alias(f"{prefix}_{name}") for name, expr in value_exprs.items()),
        )

    def has_changed(name: str) -> Column:
        return col(f"old_{name}") != col(f"new_{name}")

    outcome = (
        when(col("old_action").isNull(), "added")
        .when(col("new_action").isNull(), "removed")
        .when(has_changed("action"), "action_changed")
        .when(
            has_changed("temperature_c") | has_changed("price_eur_mwh"), "value_changed"
        )
    )
    comparison_cols = [
        f"{prefix}_{name}" for name in value_exprs for prefix in ("old", "new")
    ]
    return (
        select_run_values("old", ledger.get_previous_run(runs))
        .join(
            select_run_values("new", ledger.get_latest_run(runs)), LOCATION_HOUR, "full"
        )
        .select(*LOCATION_HOUR, outcome.alias("outcome"), *comparison_cols)
        .filter(col("outcome").isNotNull())
    )


def get_forecast_revisions(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every plausible forecast superseded by a newer run, with that hour's ``final_temp_c``.

    ``lead_hours`` is the local wall-clock time from the run's start to the forecast hour, and is negative
    for hours before the start. Each window partition has one row per run that covers the hour.
    """
    ranked_runs = ledger.run_order(ledger.get_successful_runs(runs)).withColumn(
        "started", to_local_time("run_fetched_at", rules.time_zone)
    )
    recency_window = Window.partitionBy(LOCATION_HOUR).orderBy(desc("run_order"))
    lead_seconds = (
        (col("forecast_time") - col("started")).cast("decimal(18,6)").cast("double")
    )
    return (
        staging.filter(rules.plausible())
        .join(ranked_runs.select("run_id", "run_order"), "run_id")
        .select(
            *LOCATION_HOUR,
            "run_order",
            "temperature_c",
            first("temperature_c").over(recency_window).alias("final_temp_c"),
            row_number().over(recency_window).alias("age"),
        )
        .filter(col("age") > 1)
        .join(ranked_runs, "run_order")
        .select(
            "run_id",
            *LOCATION_HOUR,
            "temperature_c",
            "final_temp_c",
            (lead_seconds / HOUR_SECONDS).alias("lead_hours"),
        )
    )


def flipped(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a ``get_forecast_revisions`` row requires a different action from its final forecast."""
    return rules.action() != rules.action("final_temp_c")


def compute_drift_by_lead(
    revisions: DataFrame, bucket_hours: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute bias, MAE, RMSE and action flips from ``get_forecast_revisions``, bucketed by lead time."""
    error = col("temperature_c") - col("final_temp_c")
    lead_bucket = (floor(col("lead_hours") / bucket_hours) * bucket_hours).cast("int")

    def mean(decimal_col: Column) -> Column:
        return F.sum(decimal_col).cast("double") / count("*")

    return revisions.groupBy(lead_bucket.alias("lead_hours")).agg(
        count("*").alias("pairs"),
        mean(error).alias("bias_c"),
        mean(F.abs(error)).alias("mae_c"),
        sqrt(mean(error * error)).alias("rmse_c"),
        count_if(flipped(rules)).alias("action_flips"),
    )


def compare_plan_to_final(
    staging: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each location-day, compare the last plan made before the day began with the final forecast."""
    ranked_runs = ledger.run_order(ledger.get_successful_runs(runs)).withColumn(
        "run_date", to_local_date("run_fetched_at", rules.time_zone)
    )
    order_exprs = {
        "final": col("run_order"),
        "planned": when(col("run_date") < col("forecast_date"), col("run_order")),
    }
    hours = (
        _get_hour_versions(staging, ranked_runs)
        .groupBy(*LOCATION_DAY, "forecast_time")
        .agg(
            *(
                max_by("temperature_c", expr).alias(f"{prefix}_temp_c")
                for prefix, expr in order_exprs.items()
            ),
            *(
                max_by("price_eur_mwh", expr).alias(f"{prefix}_price")
                for prefix, expr in order_exprs.items()
            ),
        )
        .filter(col("planned_temp_c").isNotNull())
    )
    is_planned = rules.acts("planned_temp_c")
    is_needed = rules.acts("final_temp_c")
    return hours.groupBy(LOCATION_DAY).agg(
        count("*").cast("int").alias("compared_hours"),
        count_if(is_needed & ~is_planned).cast("int").alias("missed_hours"),
        count_if(is_planned & ~is_needed).cast("int").alias("needless_hours"),
        rules.cost(sum_where(is_planned, "planned_price")).alias("planned_cost_eur"),
        rules.cost(sum_where(is_needed, "final_price")).alias("final_cost_eur"),
    )


def _get_hour_versions(staging: DataFrame, ranked_runs: DataFrame) -> DataFrame:
    """Return the usable hours of ``ranked_runs``, repartitioned by location and date.

    Versions of an hour are stored in different runs' files, so map-side aggregation would have little
    benefit. Repartitioning by day lets deduplication and all downstream daily aggregates and windows
    share a single shuffle. Each key holds one location-day of rows per run.
    """
    return (
        filter_usable_hours(staging)
        .join(ranked_runs, "run_id")
        .repartition(*LOCATION_DAY)
    )
