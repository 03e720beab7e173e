"""Build the three marts from staged hours: priced facts, hourly decisions and daily costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit, when

from spotheat import tables
from spotheat.functions import labels
from spotheat.functions.money import (
    round_to_cents,
    exact_mean,
    to_price_per_kwh,
    sum_where,
)
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.locations import with_attributes


def with_date(hours: DataFrame) -> DataFrame:
    """Add ``forecast_date``, the date of ``forecast_time`` without time zone conversion."""
    return hours.withColumn("forecast_date", col("forecast_time").cast("date"))


def filter_priced_hours(staging: DataFrame) -> DataFrame:
    """Return the hours with a non-null price, adding their date. Zero and negative prices are valid."""
    return with_date(staging.filter(col("price_eur_mwh").isNotNull()))


def filter_usable_hours(staging: DataFrame) -> DataFrame:
    """Return the hours with both a price and a temperature, as required to compute decisions and costs."""
    return filter_priced_hours(staging).filter(col("temperature_c").isNotNull())


def with_decision(hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the action, its scores and labels, the hour of day and the price per kWh to usable hours."""
    action = col("action_needed")
    score = when(rules.acts(), rules.action_score).otherwise(rules.idle_score)
    return hours.withColumn("action_needed", rules.action()).withColumns(
        {
            "forecast_hour": hour("forecast_time"),
            "price_eur_kwh": to_price_per_kwh(col("price_eur_mwh")),
            "estimated_inside_temp_c": rules.inside(),
            "temperature_score": score,
            # Temperature is the only criterion, so it is also the overall score.
            "combined_score": score,
            "suitability_label": labels.translate(action, labels.SUITABILITY),
            "main_reason": rules.reason(action),
        }
    )


def with_energy(hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each hour's energy use under rule-based and continuous operation."""
    return hours.withColumns(
        {
            "rule_based_energy_kwh": when(rules.acts(), rules.equipment_kw).otherwise(
                0
            ),
            "continuous_energy_kwh": lit(rules.equipment_kw),
        }
    )


def aggregate_daily_metrics(
    hours: DataFrame, group_keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute all daily metrics from usable hours in a single aggregation by ``group_keys``.

    Catalyst prunes the metrics that a caller does not select. Each cost is rounded to cents once,
    from its exact sum, and savings are the difference of the rounded costs, so the three values always
    reconcile. Partial days are not rescaled.
    """
    totals = hours.groupBy(*group_keys).agg(
        count("*").cast("int").alias("forecast_hours"),
        count_if(rules.heats()).cast("int").alias("heating_hours"),
        count_if(rules.ventilates()).cast("int").alias("ventilation_hours"),
        F.max("temperature_c").alias("max_temp_c"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.sum("price_eur_mwh").alias("price_sum"),
        sum_where(rules.acts(), "price_eur_mwh").alias("action_price_sum"),
    )
    action_hours = col("heating_hours") + col("ventilation_hours")
    rule_cost = round_to_cents(rules.cost(col("action_price_sum")))
    continuous_cost = round_to_cents(rules.cost(col("price_sum")))
    return totals.withColumns(
        {
            "action_hours": action_hours,
            "avg_temp_c": round_to_cents(
                exact_mean("temperature_sum", "forecast_hours")
            ).cast(tables.CELSIUS),
            "avg_price_eur_mwh": round_to_cents(
                exact_mean("price_sum", "forecast_hours")
            ).cast(tables.EUROS),
            "avg_action_price_eur_mwh": exact_mean("action_price_sum", action_hours),
            "rule_based_cost_eur": rule_cost,
            "continuous_cost_eur": continuous_cost,
            "savings_eur": continuous_cost - rule_cost,
            "weather_risk_level": rules.demand_band(action_hours),
        }
    )


def to_daily_mart(daily_metrics: DataFrame) -> DataFrame:
    """Project daily metrics, including ``location_name``, onto the daily mart schema."""
    column_mapping = {
        "continuous_cost_eur": "avg_price_cost_eur",
        "savings_eur": "estimated_savings_eur",
    }
    return daily_metrics.withColumnsRenamed(column_mapping).select(tables.DAILY.columns)


def location_days(
    staging: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``aggregate_daily_metrics`` per run, known location and date, with the location's current name.

    The dimension is joined after aggregation, when there are 24 times fewer rows to shuffle.
    """
    daily_metrics = aggregate_daily_metrics(
        filter_usable_hours(staging), tables.DAY_KEY, rules
    )
    return with_attributes(daily_metrics, locations, "location_name")


def build_daily_summary(
    staging: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the daily mart: action hours, costs, savings and demand band per run, location and date."""
    return to_daily_mart(location_days(staging, locations, rules))


def join_hours_to_locations(
    staging: DataFrame, locations: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return priced hours with their location's ``current_name``, which is null for locations not in the dimension.

    ``partition_cols`` are additional join keys by which both tables are already partitioned.
    """
    location_names = locations.select(
        *partition_cols, "location_id", col("location_name").alias("current_name")
    )
    return filter_priced_hours(staging).join(
        location_names, [*partition_cols, "location_id"], "left"
    )


def find_unscorable_hours(
    joined_hours: DataFrame, require_temperature: bool = True
) -> DataFrame:
    """Return the ``join_hours_to_locations`` rows that must be excluded from the marts, with their ``reasons``.

    Scoring an hour without a temperature would misclassify it as needing no action.
    """
    rejection_conditions = {"unknown_location": col("current_name").isNull()}
    if require_temperature:
        rejection_conditions["null_temperature"] = col("temperature_c").isNull()
    return joined_hours.withColumn(
        "reasons", labels.concat_matching_labels(rejection_conditions)
    ).filter(col("reasons") != "")


def build_from_located_hours(
    joined_hours: DataFrame,
    rules: Rules = DEFAULT_RULES,
    partition_cols: Sequence[str] = (),
) -> dict[tables.Table, DataFrame]:
    """Build all three marts from the output of ``join_hours_to_locations``, including inactive locations.

    Only the fact mart keeps hours without a temperature. If the input is partitioned by columns that
    co-locate each location-day, passing them as ``partition_cols`` avoids a shuffle.
    """
    group_keys = dict.fromkeys([*partition_cols, *tables.DAY_KEY, "location_name"])
    facts = joined_hours.filter(col("current_name").isNotNull()).withColumn(
        "location_name", col("current_name")
    )
    usable_hours = facts.filter(col("temperature_c").isNotNull())
    return {
        tables.FACT: facts.select(tables.FACT.columns),
        tables.HOURLY: with_decision(usable_hours, rules).select(tables.HOURLY.columns),
        tables.DAILY: to_daily_mart(
            aggregate_daily_metrics(usable_hours, list(group_keys), rules)
        ),
    }


def build_from_staging(
    staging: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[tables.Table, DataFrame]:
    """Build all three marts from the given staging rows."""
    return build_from_located_hours(join_hours_to_locations(staging, locations), rules)


def diff_daily_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of daily mart rows, labelling each row ``inserted``, ``replaced`` or ``deleted``."""
    outcome = (
        when(col("before.forecast_hours").isNull(), "inserted")
        .when(col("after.forecast_hours").isNull(), "deleted")
        .otherwise("replaced")
    )
    joined = before.alias("before").join(after.alias("after"), tables.DAY_KEY, "full")
    return joined.select(
        *tables.DAY_KEY,
        outcome.alias("outcome"),
        "after.forecast_hours",
        (col("after.heating_hours") + col("after.ventilation_hours")).alias(
            "action_hours"
        ),
        col("before.estimated_savings_eur").alias("savings_before_eur"),
        col("after.estimated_savings_eur").alias("savings_after_eur"),
    ).fillna(0, ["forecast_hours", "action_hours"])
