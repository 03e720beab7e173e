"""Equipment analytics: operating periods, electricity load and potential load-shifting savings.

Throughout this module, ``hours`` is the output of ``history.get_current_hours``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
)

from spotheat.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    wall_clock_seconds,
    add_hours,
)
from spotheat.functions.labels import NO_ACTION
from spotheat.functions.money import round_to_cents, exact_mean, sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.locations import with_county
from spotheat.tables import LOCATION_DAY

_BLOCK_SECONDS = 28 * DAY_SECONDS


def find_action_periods(hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find contiguous heating or ventilation periods. A missing wall-clock hour ends a period; midnight does not.

    Hours are first merged within each day, reusing the existing partitioning, so only a few periods per
    day are shuffled to be merged across midnight.
    """
    hourly_periods = hours.select(
        *LOCATION_DAY,
        col("forecast_time").alias("start_time"),
        add_hours(col("forecast_time"), 1).alias("end_time"),
        rules.action().alias("action_needed"),
        lit(1).alias("hours"),
        col("temperature_c").alias("min_temp_c"),
        col("temperature_c").alias("max_temp_c"),
        col("price_eur_mwh").alias("price_sum"),
    )
    periods = _merge_adjacent_periods(
        _merge_adjacent_periods(hourly_periods, LOCATION_DAY), ["location_id"]
    )
    return periods.filter(col("action_needed") != NO_ACTION).select(
        "location_id",
        "start_time",
        "end_time",
        "action_needed",
        "hours",
        "min_temp_c",
        "max_temp_c",
        rules.cost(col("price_sum")).alias("cost_eur"),
    )


def cheapest_hours_bound(hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute an upper bound on load-shifting savings by moving each day's action hours to its cheapest hours."""
    price_window = Window.partitionBy(LOCATION_DAY).orderBy("price_eur_mwh")
    day_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_selected = col("taken")
    return (
        hours.withColumn(
            "taken",
            row_number().over(price_window) <= count_if(rules.acts()).over(day_window),
        )
        .groupBy(LOCATION_DAY)
        .agg(
            count_if(is_selected).cast("int").alias("action_hours"),
            round_to_cents(rules.cost(sum_where(rules.acts(), "price_eur_mwh"))).alias(
                "rule_based_cost_eur"
            ),
            round_to_cents(rules.cost(sum_where(is_selected, "price_eur_mwh"))).alias(
                "cheapest_cost_eur"
            ),
            F.max(when(is_selected, col("price_eur_mwh"))).alias(
                "cutoff_price_eur_mwh"
            ),
        )
        .filter(col("action_hours") > 0)
        .select(
            *LOCATION_DAY,
            "action_hours",
            "rule_based_cost_eur",
            "cheapest_cost_eur",
            (col("rule_based_cost_eur") - col("cheapest_cost_eur")).alias(
                "shift_savings_eur"
            ),
            "cutoff_price_eur_mwh",
        )
    )


def find_preheat_hours(
    hours: DataFrame, lookback_hours: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the cheapest idle hour in the ``lookback_hours`` before each heating start. Ties go to the latest hour.

    Each location's history is partitioned into four-week blocks. Hours near the end of a block are duplicated
    into the next, which keeps window partitions small while preserving the full lookback.
    """
    lookback_seconds = lookback_hours * HOUR_SECONDS
    time_seconds = col("second")
    price = col("price_eur_mwh")
    source_block = floor(time_seconds / _BLOCK_SECONDS)
    with_blocks = hours.withColumn(
        "second", wall_clock_seconds(col("forecast_time"))
    ).withColumn(
        "block",
        explode(
            sequence(
                source_block, floor((time_seconds + lookback_seconds) / _BLOCK_SECONDS)
            )
        ),
    )
    block_window = Window.partitionBy("location_id", "block").orderBy("second")
    candidate = when(
        ~rules.acts(), struct(price, (-time_seconds).alias("age"), "forecast_time")
    )
    with_lookback = with_blocks.withColumns(
        {"heats": rules.heats(), "candidate": candidate}
    ).withColumns(
        {
            "heated_before": count_if("heats").over(
                block_window.rangeBetween(-HOUR_SECONDS, -HOUR_SECONDS)
            ),
            "cheapest": F.min("candidate").over(
                block_window.rangeBetween(-lookback_seconds, -1)
            ),
        }
    )
    starts = with_lookback.filter(
        col("heats") & (col("heated_before") == 0) & (col("block") == source_block)
    )
    return starts.select(
        "location_id",
        col("forecast_time").alias("start_time"),
        price.alias("start_price_eur_mwh"),
        col("cheapest.forecast_time").alias("preheat_time"),
        col("cheapest.price_eur_mwh").alias("preheat_price_eur_mwh"),
        rules.cost(price - col("cheapest.price_eur_mwh")).alias("gain_eur"),
    )


def county_load_curve(
    hours: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute hourly electricity demand per county and flag each day's peak. Ties go to the earliest hour."""
    load_curve = (
        with_county(hours, locations)
        .groupBy("county", "forecast_date", "forecast_time")
        .agg(
            count("*").alias("locations"),
            (count_if(rules.heats()) * rules.equipment_kw).alias("heating_kwh"),
            (count_if(rules.ventilates()) * rules.equipment_kw).alias(
                "ventilation_kwh"
            ),
            rules.cost(sum_where(rules.acts(), "price_eur_mwh")).alias("cost_eur"),
        )
    )
    total_load = col("heating_kwh") + col("ventilation_kwh")
    load_window = Window.partitionBy("county", "forecast_date").orderBy(
        total_load.desc(), "forecast_time"
    )
    return load_curve.withColumn(
        "is_daily_peak", row_number().over(load_window) == 1
    ).drop("forecast_date")


def regress_heating_on_temperature(
    hours: DataFrame,
    min_hours: int = 20,
    min_days: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a least-squares linear regression of daily heating energy on daily mean temperature per location.

    Only days with at least ``min_hours`` plausible hours are included. If energy is constant, the slope is 0
    and ``r_squared`` is null. If temperature is constant, the fit is undefined and the location is omitted.
    """
    daily_stats = (
        hours.groupBy(LOCATION_DAY)
        .agg(
            count_if(rules.plausible()).alias("hours"),
            sum_where(rules.plausible(), "temperature_c").alias("temperature_sum"),
            (count_if(rules.plausible() & rules.heats()) * rules.equipment_kw).alias(
                "kwh"
            ),
        )
        .filter(col("hours") >= min_hours)
        .withColumn("mean_c", exact_mean("temperature_sum", "hours").cast("double"))
    )
    energy_varies = F.min("kwh") < F.max("kwh")
    return (
        daily_stats.groupBy("location_id")
        .agg(
            count("*").alias("days"),
            when(energy_varies, regr_slope("kwh", "mean_c"))
            .otherwise(0.0)
            .alias("slope_kwh_per_c"),
            regr_intercept("kwh", "mean_c").alias("intercept_kwh"),
            when(energy_varies, regr_r2("kwh", "mean_c")).alias("r_squared"),
            (F.min("mean_c") < F.max("mean_c")).alias("has_line"),
        )
        .filter((col("days") >= min_days) & col("has_line"))
        .drop("has_line")
    )


def _merge_adjacent_periods(periods: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge consecutive periods that have the same action and no gap between them (gaps and islands)."""
    period_window = Window.partitionBy(partition_cols).orderBy("start_time")
    is_adjacent = col("start_time").eqNullSafe(lag("end_time").over(period_window))
    is_same_action = col("action_needed").eqNullSafe(
        lag("action_needed").over(period_window)
    )
    return (
        periods.withColumn("breaks", ~(is_adjacent & is_same_action))
        .withColumn("spell", count_if("breaks").over(period_window))
        .groupBy(*partition_cols, "spell", "action_needed")
        .agg(
            *(F.min(name).alias(name) for name in ("start_time", "min_temp_c")),
            *(F.max(name).alias(name) for name in ("end_time", "max_temp_c")),
            *(F.sum(name).alias(name) for name in ("hours", "price_sum")),
        )
    )
