"""What-if analysis for alternative schedules, tariffs and thresholds. Results are not persisted."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    trunc,
    when,
)

from spotheat.functions.clock import month_of
from spotheat.functions.money import round_to_cents, sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.marts import location_days

# A tariff is a sequence of (start hour, price in EUR/MWh) bands, starting at midnight.
type Tariff = Sequence[tuple[int, int | Decimal]]
TIME_OF_USE_TARIFF: Tariff = ((0, 35), (6, 75), (10, 48), (16, 92), (21, 55))

# Scheduled hours get an outside temperature this far past the threshold; odd hours are 1 degree Celsius warmer.
HEATING_MARGIN_C, VENTILATION_MARGIN_C = 2, 1
# For unscheduled hours, the temperature is lowest at noon and rises one step per hour from noon, up to a ceiling.
NOON_C = Decimal("16")
STEP_C = Decimal("0.4")
CEILING_C = Decimal("17.6")


def tariff_price(hour: Column, tariff: Tariff = TIME_OF_USE_TARIFF) -> Column:
    """Return the tariff price for an hour of the day."""
    bands_descending = sorted(tariff, reverse=True)
    return coalesce(
        *(
            when(hour >= start_hour, Decimal(price))
            for start_hour, price in bands_descending
        )
    )


def overlay(
    hours: DataFrame,
    plans: DataFrame,
    tariff: Tariff = TIME_OF_USE_TARIFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace temperatures with synthetic values based on each location's schedule, and prices with the tariff.

    The temperatures are chosen so that the control rule yields the scheduled action, and all other
    operators work unchanged. Heating takes precedence over ventilation. Locations without a plan take no action.
    """
    hour = F.hour("forecast_time")
    baseline_temp = least(lit(NOON_C) + F.abs(hour - 12) * lit(STEP_C), lit(CEILING_C))
    idle_temp = greatest(
        lit(rules.heating_below_c), least(baseline_temp, lit(rules.ventilation_above_c))
    )
    heating_temp = hour % 2 + (rules.heating_below_c - HEATING_MARGIN_C)
    ventilation_temp = hour % 2 + (rules.ventilation_above_c + VENTILATION_MARGIN_C)
    temperature = (
        when(array_contains("heating_at", hour), heating_temp)
        .when(array_contains("ventilation_at", hour), ventilation_temp)
        .otherwise(idle_temp)
    )
    return (
        hours.join(plans, "location_id", "left")
        .withColumns(
            {
                "temperature_c": temperature,
                "price_eur_mwh": tariff_price(hour, tariff) + _offset(),
            }
        )
        .select(hours.columns)
    )


def scenario_days(
    overlaid: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``location_days`` for an ``overlay`` result, deriving savings from unrounded costs."""
    days = location_days(overlaid, locations, rules)
    return days.withColumn(
        "savings_eur",
        round_to_cents(rules.cost(col("price_sum") - col("action_price_sum"))),
    )


def tariff_versus_spot(
    hours: DataFrame,
    plans: DataFrame,
    tariff: Tariff = TIME_OF_USE_TARIFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the spot and tariff costs of the actual action hours per location and month."""
    monthly_totals = (
        hours.filter(rules.acts())
        .groupBy("location_id", trunc("forecast_date", "month").alias("month"))
        .agg(
            count("*").alias("action_hours"),
            F.sum("price_eur_mwh").alias("spot_sum"),
            F.sum(tariff_price(F.hour("forecast_time"), tariff)).alias("tariff_sum"),
        )
    )
    spot_cost = round_to_cents(rules.cost(col("spot_sum")))
    tariff_cost = round_to_cents(
        rules.cost(col("tariff_sum") + col("action_hours") * _offset())
    )
    cheaper = (
        when(spot_cost < tariff_cost, "spot")
        .when(tariff_cost < spot_cost, "tariff")
        .otherwise("equal")
    )
    return monthly_totals.join(plans, "location_id", "left").select(
        "location_id",
        month_of("month").alias("month"),
        "action_hours",
        spot_cost.alias("spot_cost_eur"),
        tariff_cost.alias("tariff_cost_eur"),
        cheaper.alias("cheaper"),
    )


def threshold_sensitivity(
    hours: DataFrame,
    gains_c: Sequence[int] = (3, 5, 7),
    heating_thresholds_c: Sequence[int] = (10, 12, 14),
    ventilation_thresholds_c: Sequence[int] = (26, 28, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly action hours, cost and savings across all locations for each gain and threshold combination.

    For a given combination the action depends only on temperature, so the parameter grid is evaluated on
    monthly temperature histograms. A larger grid requires no additional scan of the hourly data.
    """
    histogram = hours.groupBy(
        trunc("forecast_date", "month").alias("month"), "temperature_c"
    ).agg(count("*").alias("hours"), F.sum("price_eur_mwh").alias("price_sum"))
    param_grid_sql = ", ".join(
        f"named_struct('gain_c', {gain:d}, 'low_c', {low:d}, 'high_c', {high:d})"
        for gain, low, high in product(
            gains_c, heating_thresholds_c, ventilation_thresholds_c
        )
    )
    inside_temp = col("temperature_c") + col("gain_c")
    needs_heating = inside_temp < col("low_c")
    needs_ventilation = inside_temp > col("high_c")
    return (
        histogram.withColumn("month", month_of("month"))
        .selectExpr("*", f"inline(array({param_grid_sql}))")
        .groupBy("gain_c", "low_c", "high_c", "month")
        .agg(
            F.sum("hours").alias("hours"),
            sum_where(needs_heating, "hours").alias("heating_hours"),
            sum_where(needs_ventilation, "hours").alias("ventilation_hours"),
            rules.cost(sum_where(needs_heating | needs_ventilation, "price_sum")).alias(
                "rule_based_cost_eur"
            ),
            rules.cost(
                sum_where(~(needs_heating | needs_ventilation), "price_sum")
            ).alias("savings_eur"),
        )
    )


def _offset() -> Column:
    return coalesce("price_offset", lit(0))
