"""Join spot prices to forecast hours and measure how the matching strategy affects costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from spotheat.functions.clock import (
    HOUR_SECONDS,
    UTC,
    local_to_epoch_seconds,
    epoch_to_local_times,
)
from spotheat.functions.money import round_to_cents, sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.marts import filter_priced_hours, with_date
from spotheat.operators.scaling import broadcast_if_small
from spotheat.tables import DAY_KEY, HOUR_KEY, RUN_HOUR


def key_prices_by_local_time(
    prices: DataFrame, zone: str, price_column: str = "price_eur_mwh"
) -> DataFrame:
    """Key price points by ``forecast_time``, their timestamp converted to local time in ``zone``.

    Converting the small price table avoids converting every hour of every location. The join remains
    exact: an hour only matches a price point at the start of that hour.
    """
    forecast_time = explode(epoch_to_local_times(col("epoch_second"), zone)).alias(
        "forecast_time"
    )
    return prices.select(
        "run_id", forecast_time, col("price_eur_mwh").alias(price_column)
    )


def compute_alignment_impact(
    staging: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute priced hours and rule-based cost per location-day, treating forecast times as local and as UTC.

    Forecasts use local time and prices use UTC. A loader that skips the conversion assigns each hour the
    price from two or three hours later; the difference between the two costs quantifies that error.
    """
    zones = {"local": rules.time_zone, "utc": UTC}
    local_prices, utc_prices = (
        key_prices_by_local_time(prices, zone, name) for name, zone in zones.items()
    )
    price_lookup = broadcast_if_small(local_prices.join(utc_prices, RUN_HOUR, "full"))
    hours = with_date(staging.filter(col("temperature_c").isNotNull())).join(
        price_lookup, RUN_HOUR, "left"
    )
    return hours.groupBy(DAY_KEY).agg(
        *(count(name).cast("int").alias(f"priced_hours_{name}") for name in zones),
        *(
            round_to_cents(rules.cost(sum_where(rules.acts(), name))).alias(
                f"rule_cost_{name}_eur"
            )
            for name in zones
        ),
    )


def compute_quarter_hour_impact(
    staging: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cost of each location-day's action hours at the staged price and at the hourly mean price.

    The mean depends only on run and time, so it is computed once for all locations.
    """
    action_hours = filter_priced_hours(staging).filter(rules.acts())
    hourly_means = _compute_hourly_means(
        action_hours.select(RUN_HOUR).distinct(), prices, rules.time_zone
    )
    return (
        action_hours.join(broadcast_if_small(hourly_means), RUN_HOUR)
        .groupBy(DAY_KEY)
        .agg(
            count("*").cast("int").alias("action_hours"),
            rules.cost(F.sum("price_eur_mwh")).alias("staged_cost_eur"),
            rules.cost(F.sum("mean_price")).alias("mean_cost_eur"),
        )
    )


def find_late_prices(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every unpriced hour with the price from the next successful run that has one, and the delay.

    All locations share one price series, so staging is first aggregated to one row per run and time.
    A window over the runs for each time then finds the next priced run without a self-join.
    """
    successful_runs = ledger.get_successful_runs(runs).select(
        "run_id", lit(True).alias("succeeded")
    )
    run_hours = (
        staging.groupBy(RUN_HOUR)
        .agg(
            F.max("price_eur_mwh").alias("price"),
            bool_or(col("price_eur_mwh").isNull()).alias("lacks_price"),
        )
        .join(
            runs.select("run_id", unix_micros("fetched_at").alias("started")), "run_id"
        )
        .join(successful_runs, "run_id", "left")
    )
    candidate = when(
        col("succeeded") & col("price").isNotNull(),
        struct("started", "run_id", "price"),
    )
    later_runs_window = (
        Window.partitionBy("forecast_time")
        .orderBy(desc("started"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    backfill_prices = (
        run_hours.withColumn("source", F.min(candidate).over(later_runs_window))
        .filter(col("lacks_price") & col("source").isNotNull())
        .select(
            *RUN_HOUR,
            col("source.price").alias("price_eur_mwh"),
            col("source.run_id").alias("source_run_id"),
            expr("(source.started - started) div 1000000").alias("wait_seconds"),
        )
    )
    unpriced_hours = staging.filter(col("price_eur_mwh").isNull()).select(HOUR_KEY)
    return unpriced_hours.join(
        broadcast_if_small(backfill_prices), RUN_HOUR, "left"
    ).select(*HOUR_KEY, "price_eur_mwh", "source_run_id", "wait_seconds")


def _compute_hourly_means(
    run_hours: DataFrame, prices: DataFrame, zone: str
) -> DataFrame:
    """Average each run's price points over the 60 minutes starting at each ``forecast_time``.

    The interval overlaps at most two hourly buckets, so the range join can be written as an equi-join.
    """
    start = col("start")
    epoch_second = col("epoch_second")
    end = start + HOUR_SECONDS - 1
    intervals = run_hours.withColumn(
        "start", local_to_epoch_seconds(col("forecast_time"), zone)
    ).withColumn(
        "whole_hour",
        explode(sequence(floor(start / HOUR_SECONDS), floor(end / HOUR_SECONDS))),
    )
    return (
        intervals.join(
            prices.withColumn("whole_hour", floor(epoch_second / HOUR_SECONDS)),
            ["run_id", "whole_hour"],
        )
        .filter(epoch_second.between(start, end))
        .groupBy(RUN_HOUR)
        .agg((F.sum("price_eur_mwh").cast("double") / count("*")).alias("mean_price"))
    )
