"""Reproduce users' report selections for all logged dashboard views at once.

Each view's location list is exploded and joined to the run's metrics. Per-view window partitions are
bounded by the list size times the days in the forecast horizon. A location selected by many views
creates a skewed join key, which ``broadcast_if_small`` handles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from spotheat.functions.labels import format_long_date
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.locations import display_order
from spotheat.operators.marts import location_days
from spotheat.operators.reports import CARD_METRICS, format_cards
from spotheat.operators.scaling import broadcast_if_small, checkpoint
from spotheat.tables import LOCATION_DAY


def get_default_locations(
    views: DataFrame, available_locations: DataFrame, fallback_size: int = 5
) -> DataFrame:
    """Return each view's available preferred locations in list order, or else the first ``fallback_size`` available."""
    available_locations = broadcast_if_small(
        available_locations.select("location_id", "location_name", "display_order")
    )
    position = row_number().over(Window.partitionBy("view_id").orderBy("list_index"))
    preferred = _join_selected_locations(views, available_locations).select(
        "view_id", position.alias("position"), "location_id", "location_name"
    )

    sort_key = struct(
        col("display_order").isNull(), "display_order", "location_name", "location_id"
    )
    fallback_options = (
        available_locations.orderBy(display_order())
        .limit(fallback_size)
        .agg(sort_array(collect_list(sort_key)))
    )
    fallback = (
        views.join(preferred.filter(col("position") == 1), "view_id", "left_anti")
        .withColumn("first_few", fallback_options.scalar())
        .select("view_id", posexplode("first_few").alias("index", "option"))
        .select(
            "view_id",
            (col("index") + 1).alias("position"),
            "option.location_id",
            "option.location_name",
        )
    )
    return preferred.withColumn("is_fallback", lit(False)).union(
        fallback.withColumn("is_fallback", lit(True))
    )


def available_dates(views: DataFrame, days: DataFrame) -> DataFrame:
    """Return the dates with data for each view's locations, flagging the initially selected date."""
    dates = (
        _join_selected_locations(views, broadcast_if_small(days.select(LOCATION_DAY)))
        .groupBy("view_id", "view_date", "forecast_date")
        .agg(count("*").alias("locations"))
    )
    return dates.select(
        "view_id",
        "forecast_date",
        row_number()
        .over(Window.partitionBy("view_id").orderBy("forecast_date"))
        .alias("position"),
        format_long_date("forecast_date").alias("date_label"),
        "locations",
        _is_shown_date().alias("is_selected"),
    )


def build_daily_comparison(views: DataFrame, days: DataFrame) -> DataFrame:
    """Rank each view's locations on its displayed date by action hours, descending."""
    output_columns = [
        *LOCATION_DAY,
        "action_hours",
        "rule_based_cost_eur",
        "continuous_cost_eur",
        "savings_eur",
    ]
    rank_window = Window.partitionBy("view_id").orderBy(
        desc("action_hours"), "location_id"
    )
    return (
        _join_selected_locations(views, broadcast_if_small(days.select(output_columns)))
        .withColumn("is_shown", _is_shown_date())
        .filter("is_shown")
        .select(
            "view_id", *output_columns, row_number().over(rank_window).alias("position")
        )
    )


def build_headline_cards(views: DataFrame, days: DataFrame) -> DataFrame:
    """Build each view's three formatted headline cards for its detail location and date."""
    days = broadcast_if_small(days.select(*LOCATION_DAY, *CARD_METRICS))
    selected_metrics = _resolve_detail_selection(views, days).join(days, LOCATION_DAY)
    return selected_metrics.select(
        "view_id", "location_id", "forecast_date", inline(format_cards())
    )


def build_temperature_detail(
    views: DataFrame, hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return outside and inside temperatures for each view's detail location and date, with both limits."""
    selections = checkpoint(
        _resolve_detail_selection(
            views, broadcast_if_small(hours.select(LOCATION_DAY).distinct())
        )
    )
    selected_hours = hours.join(
        selections.select(LOCATION_DAY).distinct(), LOCATION_DAY, "left_semi"
    )
    series = broadcast_if_small(
        selected_hours.select(*LOCATION_DAY, "forecast_time", "temperature_c")
    )
    return selections.join(series, LOCATION_DAY).select(
        "view_id",
        "forecast_time",
        "location_id",
        col("temperature_c").alias("outside_temp_c"),
        rules.inside().alias("inside_temp_c"),
        lit(rules.low_limit_c).alias("low_limit_c"),
        lit(rules.high_limit_c).alias("high_limit_c"),
    )


def build_captions(views: DataFrame, days: DataFrame) -> DataFrame:
    """Build each view's detail and comparison labels. Both are null if the view has no location."""
    location_names = broadcast_if_small(
        days.select("location_id", "location_name").distinct()
    )
    detail = _resolve_detail_selection(
        views, broadcast_if_small(days.select(LOCATION_DAY))
    ).join(location_names, "location_id")
    view_label = concat_ws(
        ", ", "location_name", format_long_date("forecast_date")
    ).alias("view_label")
    ordered_names = sort_array(collect_list(struct("list_index", "location_name")))[
        "location_name"
    ]
    comparison_labels = (
        _join_selected_locations(views, location_names)
        .groupBy("view_id")
        .agg(array_join(ordered_names, ", ").alias("compared_label"))
    )
    labels = detail.select("view_id", view_label).join(comparison_labels, "view_id")
    return views.select("view_id").join(labels, "view_id", "left")


def get_metrics_as_of_open(
    views: DataFrame,
    staging: DataFrame,
    runs: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each view's headline metrics from the latest run as of the time the view was opened."""
    output_columns = [
        "forecast_date",
        "action_hours",
        "rule_based_cost_eur",
        "continuous_cost_eur",
    ]
    join_keys = ["run_id", "location_id"]
    selections = views.select(
        "view_id",
        "opened_at",
        "view_date",
        col("detail_location_id").alias("location_id"),
    )
    views_with_run = checkpoint(ledger.with_run_as_of(selections, "opened_at", runs))
    matched_staging = staging.join(
        broadcast_if_small(views_with_run.select(join_keys).dropna().distinct()),
        join_keys,
        "left_semi",
    )
    selected_metrics = (
        views_with_run.join(
            broadcast_if_small(
                location_days(matched_staging, locations, rules).select(
                    *join_keys, *output_columns
                )
            ),
            join_keys,
        )
        .groupBy("view_id")
        .agg(min_by(struct(*output_columns), _date_preference()).alias("shown"))
    )
    return views_with_run.join(selected_metrics, "view_id", "left").select(
        "view_id", "run_id", "shown.*"
    )


def _join_selected_locations(views: DataFrame, location_data: DataFrame) -> DataFrame:
    """Explode each view's location list and join ``location_data``. A duplicate id keeps its first ``list_index``."""
    exploded_ids = posexplode(array_distinct("location_ids")).alias(
        "list_index", "location_id"
    )
    return views.select(
        "view_id", "view_date", "detail_location_id", exploded_ids
    ).join(location_data, "location_id")


def _resolve_detail_selection(views: DataFrame, days: DataFrame) -> DataFrame:
    """Resolve the detail location and date for each view.

    If the requested location is not among the view's available locations, fall back to the first that is.
    """
    is_other_location = ~col("location_id").eqNullSafe(col("detail_location_id"))
    return (
        _join_selected_locations(views, days)
        .groupBy("view_id")
        .agg(
            min_by("location_id", struct(is_other_location, "list_index")).alias(
                "location_id"
            ),
            min_by("forecast_date", _date_preference()).alias("forecast_date"),
        )
    )


def _date_preference() -> Column:
    """Return a sort key that puts the view's requested date first, then the others in ascending order."""
    return struct(~col("forecast_date").eqNullSafe(col("view_date")), "forecast_date")


def _is_shown_date() -> Column:
    shown_date = min_by("forecast_date", _date_preference()).over(
        Window.partitionBy("view_id")
    )
    return col("forecast_date") == shown_date
