"""Build the datasets for the report's cards, charts and tables across all locations.

``hours`` holds one run's usable hours and ``days`` holds its ``marts.location_days``. Everything is keyed
by ``location_id``, so locations with the same name are not merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    format_string,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from spotheat.functions import labels
from spotheat.functions.money import to_price_per_kwh
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger, quality
from spotheat.operators.locations import (
    filter_active,
    covered,
    display_order,
    with_attributes,
)
from spotheat.operators.marts import with_decision
from spotheat.operators.scaling import with_position

DAILY_FEED_COLUMNS = [
    "location_id",
    "location_name",
    "forecast_date",
    "heating_hours",
    "ventilation_hours",
    "avg_price_eur_mwh",
    "rule_based_cost_eur",
    "avg_price_cost_eur",
    "estimated_savings_eur",
    "weather_risk_level",
]

# Daily metrics required by ``format_cards``.
CARD_METRICS = [
    "heating_hours",
    "ventilation_hours",
    "action_hours",
    "avg_price_eur_mwh",
    "avg_action_price_eur_mwh",
    "rule_based_cost_eur",
    "continuous_cost_eur",
    "savings_eur",
]


def filter_by_selection(
    df: DataFrame,
    location_ids: Collection[str] | None = None,
    date: dt.date | None = None,
) -> DataFrame:
    """Filter hourly or daily rows to the selected locations and date. Empty ``location_ids`` matches no rows."""
    if location_ids is not None:
        df = df.filter(col("location_id").isin(list(location_ids)))
    return df if date is None else df.filter(col("forecast_date") == date)


def build_hourly_feed(
    hours: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each hour's decision with its location's county and a date label, in display order."""
    enriched_hours = with_attributes(
        hours, locations, "location_name", "county", "display_order"
    )
    return with_decision(
        enriched_hours.orderBy(
            asc_nulls_last("display_order"), "forecast_time", "location_id"
        ),
        rules,
    ).select(
        "location_id",
        "location_name",
        "county",
        "display_order",
        "forecast_time",
        "forecast_date",
        "forecast_hour",
        labels.format_weekday_date("forecast_date").alias("forecast_date_label"),
        "temperature_c",
        "estimated_inside_temp_c",
        "price_eur_mwh",
        "action_needed",
        "combined_score",
        "suitability_label",
        "main_reason",
    )


def daily_feed(daily_mart: DataFrame) -> DataFrame:
    """Select hours, prices, costs and demand band from the daily mart, sorted by location name and date."""
    return daily_mart.select(DAILY_FEED_COLUMNS).orderBy(
        "location_name", "forecast_date", "location_id"
    )


def get_available_locations(hours: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the locations that have report data, including inactive ones."""
    return covered(locations, hours).select(
        "location_id", "location_name", "display_order"
    )


def location_options(hours: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the available locations, numbered in display order."""
    return with_position(get_available_locations(hours, locations), display_order())


def available_dates(days: DataFrame) -> DataFrame:
    """Return the dates that have report data in ascending order, with a location count for each."""
    dates = days.groupBy("forecast_date").agg(count("*").alias("locations"))
    return dates.select(
        "forecast_date",
        labels.format_long_date("forecast_date").alias("date_label"),
        "locations",
    ).orderBy("forecast_date")


def build_kpi_cards(days: DataFrame) -> DataFrame:
    """Return three KPIs per location-day: action hours, their mean price, and cost versus always-on operation."""
    return days.select(
        "location_id",
        "location_name",
        "forecast_date",
        "heating_hours",
        "ventilation_hours",
        "action_hours",
        (col("action_hours") > 0).alias("needs_action"),
        _day_price().alias("avg_price_eur_kwh"),
        _action_price().alias("avg_action_price_eur_kwh"),
        labels.format_unit_price(_action_price()).alias("action_price_text"),
        "rule_based_cost_eur",
        "continuous_cost_eur",
        "savings_eur",
    )


def format_cards() -> Column:
    """Format a location-day's three KPI cards as an array of ``(position, title, value, note)`` structs."""
    rule_cost, continuous_cost, savings = map(
        labels.euro_text, ("rule_based_cost_eur", "continuous_cost_eur", "savings_eur")
    )
    hours_note = format_string(labels.HOURS_NOTE, "heating_hours", "ventilation_hours")
    price_note = format_string(
        labels.PRICE_NOTE, labels.format_unit_price(_day_price())
    )
    cost_note = format_string(labels.COST_NOTE, continuous_cost, savings)

    def build_card(position: int, title: str, value: Column, note: Column) -> Column:
        header_fields = lit(position).alias("position"), lit(title).alias("title")
        return struct(*header_fields, value.alias("value"), note.alias("note"))

    return array(
        build_card(
            1, labels.HOURS_CARD, format_string("%d h", "action_hours"), hours_note
        ),
        build_card(
            2, labels.PRICE_CARD, labels.format_unit_price(_action_price()), price_note
        ),
        build_card(3, labels.COST_CARD, rule_cost, cost_note),
    )


def rank_by_activity(days: DataFrame) -> DataFrame:
    """Rank locations within each date by action hours, descending."""
    daily_activity = days.select(
        "location_id",
        "location_name",
        "forecast_date",
        "heating_hours",
        "ventilation_hours",
        "action_hours",
    )
    return _rank_by(daily_activity, "action_hours")


def action_hours_long(days: DataFrame) -> DataFrame:
    """Unpivot the ``rank_by_activity`` result into heating and ventilation rows for a stacked bar chart."""
    activity_columns = [
        col(f"{action}_hours").alias(label)
        for action, label in labels.ACTIVITIES.items()
    ]
    id_columns = [
        "location_id",
        "location_name",
        "forecast_date",
        "action_hours",
        "position",
    ]
    return (
        rank_by_activity(days)
        .unpivot(id_columns, activity_columns, "activity", "hours")
        .select(
            "location_id",
            "location_name",
            "forecast_date",
            labels.format_short_date("forecast_date").alias("date_label"),
            "activity",
            "hours",
            col("action_hours").alias("total_hours"),
            "position",
        )
    )


def build_price_comparison(days: DataFrame) -> DataFrame:
    """Return the mean price of each day and of its action hours, if any. The higher price ranks first."""
    action_ranks_first = _action_price() >= _day_price()

    def build_bar(kind: str, price: Column, position: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            price.cast("double").alias("eur_kwh"),
            position.alias("position"),
        )

    bars = array(
        build_bar(
            labels.ACTION_HOURS_PRICE,
            _action_price(),
            when(action_ranks_first, 1).otherwise(2),
        ),
        build_bar(
            labels.DAY_MEAN_PRICE,
            _day_price(),
            when(action_ranks_first, 2).otherwise(1),
        ),
    )
    return days.select("location_id", "forecast_date", inline(bars)).filter(
        col("eur_kwh").isNotNull()
    )


def cost_breakdown(days: DataFrame) -> DataFrame:
    """Unpivot each location-day into rule-based cost and savings rows, which sum to its always-on cost."""
    components = [
        col("rule_based_cost_eur").alias(labels.RULE_COST),
        col("savings_eur").alias(labels.SAVINGS),
    ]
    return days.unpivot(
        ["location_id", "forecast_date", "continuous_cost_eur"],
        components,
        "component",
        "eur",
    ).select("location_id", "forecast_date", "component", "eur", "continuous_cost_eur")


def savings_ranking(days: DataFrame) -> DataFrame:
    """Rank locations within each date by savings, descending."""
    metric_columns = [
        "action_hours",
        "heating_hours",
        "ventilation_hours",
        "rule_based_cost_eur",
        "savings_eur",
        "continuous_cost_eur",
        "avg_price_eur_kwh",
        "weather_risk_level",
    ]
    daily_metrics = days.withColumn("avg_price_eur_kwh", _day_price()).select(
        "forecast_date", "location_id", "location_name", *metric_columns
    )
    return _rank_by(daily_metrics, "savings_eur").select(
        "forecast_date",
        "position",
        "location_id",
        "location_name",
        labels.format_long_date("forecast_date").alias("date_label"),
        *metric_columns,
    )


def active_locations(locations: DataFrame) -> DataFrame:
    """Return the active locations, numbered in display order."""
    columns = ["location_id", "location_name", "county", "latitude", "longitude"]
    return with_position(
        filter_active(locations).select(*columns, "display_order"), display_order()
    ).select("position", *columns)


def build_run_caption(runs: DataFrame, check_results: DataFrame) -> DataFrame:
    """Return a single row with the report's run, if any, and the number of quality checks with problems."""
    latest_run = ledger.get_latest_run(runs).select(
        struct("run_id", "fetched_at", "forecast_days", "message")
    )
    problem_count = quality.problems(check_results).agg(
        count("*").alias("problem_checks")
    )
    warning = format_string(labels.CHECKS_WITH_PROBLEMS, "problem_checks")
    label = (
        when(col("problem_checks") > 0, warning)
        .otherwise(labels.CHECKS)
        .alias("quality_label")
    )
    return problem_count.withColumn("run", latest_run.scalar()).select(
        "run.*", "problem_checks", label
    )


def build_status_report(
    runs: DataFrame, locations: DataFrame, check_results: DataFrame
) -> DataFrame:
    """Build an operational summary with three sections: recent runs, active locations and quality checks."""
    run_rows = ledger.get_recent_runs(runs).selectExpr(
        "fetched_at",
        "run_id AS item",
        "status AS label",
        "message AS note",
        "forecast_days AS amount",
    )
    location_rows = active_locations(locations).withColumnsRenamed(
        {"location_id": "item", "location_name": "label", "county": "note"}
    )
    check_rows = check_results.selectExpr(
        "test_name AS item", "status AS label", "failed_rows AS amount"
    )
    sections = {
        "runs": _add_row_numbers(run_rows, ascending=False),
        "locations": location_rows,
        "checks": _add_row_numbers(check_rows, ascending=True),
    }
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            section.withColumn("section", lit(name))
            for name, section in sections.items()
        ),
    ).select(
        "section",
        "position",
        "item",
        "label",
        "note",
        "amount",
        "fetched_at",
        "latitude",
        "longitude",
    )


def _day_price() -> Column:
    return to_price_per_kwh(col("avg_price_eur_mwh"))


def _action_price() -> Column:
    return to_price_per_kwh(col("avg_action_price_eur_mwh"))


def _rank_by(days: DataFrame, metric: str) -> DataFrame:
    return with_position(
        days, [desc(metric), "location_name", "location_id"], within=["forecast_date"]
    )


def _add_row_numbers(df: DataFrame, ascending: bool) -> DataFrame:
    """Add a 1-based ``position``, sorting by all columns from left to right. For small, bounded inputs only."""
    collected = df.agg(sort_array(collect_list(struct("*")), ascending).alias("lines"))
    return collected.select(posexplode("lines").alias("index", "line")).select(
        "line.*", (col("index") + 1).alias("position")
    )
