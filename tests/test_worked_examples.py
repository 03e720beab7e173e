"""Query tests on small inputs with hand-calculated results, covering ties, boundary values, nulls and fallbacks.

At a price of 200, one hour costs 1 euro. Heating starts below 7 degrees outside and ventilation starts above 23.
"""

from __future__ import annotations

import pytest

from spotheat import tables
from spotheat.plans.catalog import discover_queries
from tests.rows import (
    TODAY,
    at_hour,
    day,
    hour,
    listed,
    location,
    prices,
    run,
    utc,
    values,
    write_inputs,
)

pytestmark = pytest.mark.filterwarnings("ignore::spotheat.errors.DataWarning")

INPUTS = {
    "runs": tables.RUNS,
    "staging": tables.STAGING,
    "locations": tables.LOCATIONS,
    "location_list": tables.LOCATION_LIST,
    "views": tables.DASHBOARD_VIEWS,
    "plans": tables.SCENARIO_PLANS,
    "corrections": tables.INCOMING_CORRECTIONS,
    "price_responses": tables.PRICE_RESPONSES,
}
UNKNOWN = "Täpsustamata"


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given rows. Inputs default to one successful run and the locations a, b and c."""

    def run_query(name, **input_rows):
        input_rows = {
            "runs": [run()],
            "locations": [location(key) for key in "abc"],
        } | input_rows
        write_inputs(
            tmp_path, {table: input_rows.get(key, []) for key, table in INPUTS.items()}
        )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def view(view_id, location_ids=None, detail=None, date=None, opened=0):
    filters = {
        "location_ids": location_ids,
        "detail_location_id": detail,
        "view_date": date,
    }
    return {"view_id": view_id, "opened_at": utc(opened), **filters}


def of(location_id, time=0, temperature=10, price=200, run_id="r1", **changes):
    return hour(
        time, temperature, price, location_id=location_id, run_id=run_id, **changes
    )


TWO_DAYS = [
    of("a", 0, 6.99),
    of("a", 1, 7),
    of("b", 0, 23.01, 400),
    of("b", 24, 23),
    of("c", 0, price=None),
]


def test_default_locations_preserve_preferred_order_or_fall_back_to_first_five(query):
    display_orders = {"a": None, "b": 2, "c": 1, "d": 2, "e": 2, "f": 3}
    locations = [
        location(key, display_order=n, location_name="Z" if key == "b" else "N")
        for key, n in display_orders.items()
    ]
    views = [view(1, ["f", None, "A", "a", "f"]), view(2, ["gone"]), view(3)]
    result_df = query(
        "view_default_locations",
        locations=locations,
        staging=list(map(of, display_orders)),
        views=views,
    )
    fallback_rows = [
        (view_id, n, key, True)
        for view_id in (2, 3)
        for n, key in enumerate("cdebf", 1)
    ]
    assert values(result_df.drop("location_name")) == [
        (1, 1, "f", False),
        (1, 2, "a", False),
        *fallback_rows,
    ]


def test_view_selects_requested_date_or_falls_back_to_earliest(query):
    views = [
        view(1, ["a", "b", "a"], date=day(1)),
        view(2, ["b"], date=day(9)),
        view(3, ["c"]),
    ]
    assert values(query("view_available_dates", staging=TWO_DAYS, views=views)) == [
        (1, TODAY, 1, "15.01.2026", 2, False),
        (1, day(1), 2, "16.01.2026", 1, True),
        (2, TODAY, 1, "15.01.2026", 1, True),
        (2, day(1), 2, "16.01.2026", 1, False),
    ]


def test_daily_comparison_ranks_by_demand_then_location_id(query):
    staging = [*TWO_DAYS, of("c", 1, 0), of("c", 2, 0)]
    views = [view(1, ["b", "a", "c"]), view(2, ["a", "b"], date=day(1))]
    assert values(query("view_daily_comparison", staging=staging, views=views)) == [
        (1, "a", TODAY, 1, 1, 2, 1, 2),
        (1, "b", TODAY, 1, 2, 2, 0, 3),
        (1, "c", TODAY, 2, 2, 2, 0, 1),
        (2, "b", day(1), 0, 0, 1, 1, 1),
    ]


DETAIL_VIEWS = [
    view(1, ["c", "b", "a"], "c"),
    view(2, ["b", "a"], "a"),
    view(3, ["a", "b"], "a", day(1)),
    view(4, []),
]


def test_temperature_detail_falls_back_to_first_location_and_can_be_empty(query):
    assert values(
        query("view_temperature_detail", staging=TWO_DAYS, views=DETAIL_VIEWS)
    ) == [
        (1, at_hour(0), "b", 23.01, 28.01, 12, 28),
        (2, at_hour(0), "a", 6.99, 11.99, 12, 28),
        (2, at_hour(1), "a", 7, 12, 12, 28),
    ]


def test_headline_cards_format_days_with_and_without_demand(query):
    cards_df = query(
        "view_headline_cards",
        staging=TWO_DAYS,
        views=[view(1, ["a"]), view(2, ["b"], date=day(1))],
    )
    assert values(cards_df, "view_id", "position", "value", "note") == [
        (1, 1, "1 h", "Küte 1 h, ventilatsioon 0 h"),
        (1, 2, "0.2000 €/kWh", "Päeva keskmine 0.2000 €/kWh"),
        (1, 3, "1.00 €", "Pidev 2.00 €, sääst 1.00 €"),
        (2, 1, "0 h", "Küte 0 h, ventilatsioon 0 h"),
        (2, 2, "Vajadus puudub", "Päeva keskmine 0.2000 €/kWh"),
        (2, 3, "0.00 €", "Pidev 1.00 €, sääst 1.00 €"),
    ]


def test_view_uses_latest_successful_run_as_of_open_time(query):
    runs = [run("r1", 0), run("r2", 5), run("r3", 5), run("failed", 6, "error")]
    staging = [
        of("a", 0, 0),
        of("a", 24),
        of("a", 0, run_id="r2"),
        of("a", 48, 30, 600, "r3"),
    ]
    views = [
        view(1, detail="a", opened=-0.01),
        view(2, None, "a", day(1), 4.99),
        view(3, None, "a", day(1), 5),
    ]
    assert values(
        query(
            "view_as_opened",
            runs=runs,
            staging=staging,
            views=[*views, view(4, ["a"], opened=99)],
        )
    ) == [
        (1, None, None, None, None, None),
        (2, "r1", day(1), 0, 0, 1),
        (3, "r3", day(2), 1, 3, 3),
        (4, "r3", None, None, None, None),
    ]


def test_rollup_counts_distinct_locations_and_sums_rounded_daily_values(query):
    staging = [of("a", 0, 0, 1), of("a", 24, 0, 1), of("a", 500), of("unlisted")]
    assert values(query("savings_rollup", staging=staging)) == [
        ("county", "North", "*", 1, 3, 10, 0.02, 1),
        ("county", UNKNOWN, "*", 1, 1, 0, 0, 1),
        ("county_month", "North", "2026-01", 1, 2, 10, 0.02, 0),
        ("county_month", "North", "2026-02", 1, 1, 0, 0, 1),
        ("county_month", UNKNOWN, "2026-01", 1, 1, 0, 0, 1),
        ("month", "*", "2026-01", 2, 3, 10, 0.02, 1),
        ("month", "*", "2026-02", 1, 1, 0, 0, 1),
        ("total", "*", "*", 2, 4, 10, 0.02, 2),
    ]


def test_rolling_trend_window_includes_six_preceding_calendar_days(query):
    staging = [
        of("a", 24),
        *(of("a", time, 0) for time in (0, 1, 6 * 24, 7 * 24, 7 * 24 + 1)),
    ]
    assert values(
        query("rolling_demand_trend", staging=staging).drop("location_id")
    ) == [
        (day(0), 2, 0, None, 1, 2, 0),
        (day(1), 0, 1, -2, 2, 1, 1),
        (day(6), 1, 0, None, 3, 1, 1),
        (day(7), 2, 0, 1, 3, 1, 1),
    ]


def test_detects_changes_between_last_two_successful_runs(query):
    old_rows = [of("a", 0), of("a", 1, 7), of("a", 2), of("a", 3)]
    new_rows = [
        of("a", *row, run_id="r2")
        for row in ((0,), (1, 6.99), (2, 10, 201), (3, None), (4, 30))
    ]
    changes_df = query(
        "latest_run_changes",
        runs=[run("r0", -1), run("r1"), run("r2")],
        staging=old_rows + new_rows,
    )
    assert values(
        changes_df, "forecast_time", "outcome", "old_action", "new_action"
    ) == [
        (at_hour(1), "action_changed", "none", "heating"),
        (at_hour(2), "value_changed", "none", "none"),
        (at_hour(3), "removed", "none", None),
        (at_hour(4), "added", None, "ventilation"),
    ]


def test_forecast_drift_rounds_local_lead_time_down(query):
    early_rows = [
        of("a", 1, 6, None),
        of("a", 2, 11),
        of("a", 7, 3),
        of("a", 8, 50),
        of("a", 9, 50.01),
    ]
    final_rows = [of("a", time, run_id="r2") for time in (1, 2, 7, 8, 9)]
    assert values(
        query(
            "forecast_drift_by_lead",
            runs=[run("r1"), run("r2", 1)],
            staging=early_rows + final_rows,
        )
    ) == [
        (-6, 1, -4, 4, 4, 1),
        (0, 2, -3, 4, 5, 1),
        (6, 1, 40, 40, 40, 1),
    ]


def test_day_ahead_plan_uses_last_run_before_local_midnight(query):
    runs = [run("older", -9), run("eve", -2.01), run("midnight", -2)]
    planned_rows = [
        of("a", 0, 0, 900, "older"),
        *(of("a", *row, run_id="eve") for row in ((0, 10), (1, 0), (2, 0, 2))),
    ]
    final_rows = [
        of("a", time, temperature, 400, "midnight")
        for time, temperature in ((0, 0), (1, 10), (3, 0))
    ]
    review_df = query(
        "day_ahead_plan_review", runs=runs, staging=planned_rows + final_rows
    )
    assert values(review_df) == [("a", TODAY, 3, 1, 1, 1.01, 2.01)]


def test_cheapest_hours_include_tied_and_negative_prices(query):
    hours = [(0, 800), (0, 600), (30, 200), (10, 200), (10, 200), (10, -100)]
    staging = [of("a", time, *row) for time, row in enumerate(hours)] + [of("b")]
    assert values(query("cheapest_hours_bound", staging=staging)) == [
        ("a", TODAY, 3, 8, 1.5, 6.5, 200)
    ]


def test_peak_load_ties_resolve_to_earliest_hour(query):
    staging = [
        of("a", 0),
        of("a", 1, 0),
        of("b", 1),
        of("b", 2, 30, 400),
        of("unlisted", 5),
    ]
    assert values(query("county_load_curve", staging=staging)) == [
        ("North", at_hour(0), 1, 0, 0, 0, False),
        ("North", at_hour(1), 2, 5, 0, 1, True),
        ("North", at_hour(2), 1, 0, 5, 2, False),
        (UNKNOWN, at_hour(5), 1, 0, 0, 0, True),
    ]


def test_tariff_band_end_hour_is_inclusive(query):
    staging = [of("a", time, 0, 100) for time in (5, 6, 9, 10, 15, 16, 20, 21)] + [
        of("b", 0, 0, 36),
        of("c", 0, 0, 35),
    ]
    plans = [{"location_id": "b"}, {"location_id": "c", "price_offset": 5}]
    assert values(
        query("tariff_versus_spot", staging=[*staging, of("c", 1)], plans=plans).drop(
            "month"
        )
    ) == [
        ("a", 8, 4, 2.6, "tariff"),
        ("b", 1, 0.18, 0.18, "equal"),
        ("c", 1, 0.18, 0.2, "spot"),
    ]


def test_temperature_at_threshold_triggers_no_action_under_any_setting(query):
    result_df = query(
        "threshold_sensitivity", staging=[of("a", 0, 7), of("a", 1, 23, 400)]
    ).drop("month", "hours")
    metrics_by_setting = {row[:3]: row[3:] for row in values(result_df)}
    assert len(metrics_by_setting) == 27
    assert [
        metrics_by_setting[key]
        for key in ((5, 12, 28), (3, 10, 26), (3, 12, 28), (7, 12, 28), (5, 14, 26))
    ] == [
        (0, 0, 0, 3),
        (0, 0, 0, 3),
        (1, 0, 1, 2),
        (0, 1, 2, 1),
        (1, 1, 3, 0),
    ]


def test_treating_local_time_as_utc_joins_prices_from_two_hours_later(query):
    staging = [of("a", 2, 0, None), of("a", 3), of("a", 4, None)]
    result_df = query(
        "price_alignment_impact",
        staging=staging,
        price_responses=[prices({0: 200, 1: 9, 2: 600})],
    )
    assert values(result_df) == [("r1", "a", TODAY, 2, 1, 1, 3)]


def test_backfills_price_from_first_strictly_later_successful_run(query):
    runs = [
        run("r1", 0, "error"),
        run("twin", 0),
        run("failed", 0.5, "error"),
        run("x", 1),
        run("y", 1),
    ]
    candidate_rows = [
        of("b", 0, 10, price, run_id)
        for price, run_id in enumerate(("twin", "failed", "x", "y"))
    ]
    unpriced_rows = [
        of("a", 0, price=None),
        of("a", 1, price=None),
        of("a", 0, 10, None, "unlisted"),
    ]
    result_df = query(
        "backfill_late_prices",
        runs=runs,
        staging=[*candidate_rows, of("c", 0, 10, -5, "x"), *unpriced_rows],
    )
    assert values(result_df.drop("location_id")) == [
        ("r1", at_hour(0), 2, "x", 3600),
        ("r1", at_hour(1), None, None, None),
        ("unlisted", at_hour(0), None, None, None),
    ]


def test_price_coverage_includes_zero_price_and_negative_lead_time(query):
    staging = [
        of("a", -1),
        of("a", 0, 0, 0),
        of("a", 1, 0, None),
        of("a", 2, 7, None),
        of("a", 23, None, None, "r2"),
    ]
    runs = [run("r1", 23), run("r2", 23.9), run("failed", 23, "error")]
    assert values(
        query(
            "price_coverage_by_lead",
            runs=runs,
            staging=[*staging, of("a", run_id="failed")],
        )
    ) == [
        (23, -1, 1, 1, 1, 1, 0),
        (23, 0, 2, 4, 1, 0.25, 1),
    ]


def test_outlier_requires_five_peers_and_deviation_over_twelve_degrees(query):
    temperatures_by_hour = {
        0: [-11, 0, 0, 2, 2, 13.01],
        1: [0, 0, 0, 40, 999],
        2: [0, 0, 0, 0, -50],
    }
    staging = [
        of(str(n), time, value)
        for time, group in temperatures_by_hour.items()
        for n, value in enumerate(group)
    ]
    assert values(
        query("peer_temperature_outliers", staging=staging).drop(
            "run_id", "location_id"
        )
    ) == [
        (at_hour(0), 13.01, 6, 1, 12.01),
        (at_hour(2), -50, 5, 0, -50),
    ]


def test_reverting_to_previous_name_creates_new_version(query):
    staging = [
        of("a", run_id=f"r{n}", location_name=name)
        for n, name in enumerate(["Old", "Old", "old", "Old"])
    ]
    staging += [
        of("a", 1, run_id="r1", location_name="Later hour"),
        of("a", run_id="unlisted"),
    ]
    history_df = query(
        "location_attribute_history",
        runs=[run(f"r{n}", n, "error") for n in range(4)],
        staging=staging,
    )
    assert values(
        history_df, "version", "location_name", "runs", "valid_from", "valid_to"
    ) == [
        (1, "Old", 2, utc(0), utc(2)),
        (2, "old", 1, utc(2), utc(3)),
        (3, "Old", 1, utc(3), None),
    ]


def test_sync_preview_comparison_is_case_sensitive_and_null_safe(query):
    stored_locations = [
        location("a"),
        location("b", county=None, location_name="b"),
        location("c"),
    ]
    result_df = query(
        "location_sync_changes",
        locations=stored_locations,
        location_list=list(map(location, "abd")),
        staging=TWO_DAYS,
    )
    assert values(result_df) == [
        ("a", "same", None, 2),
        ("b", "changed", "location_name,county", 2),
        ("c", "unlisted", None, 1),
        ("d", "new", None, 0),
    ]


def test_row_counts_decrease_across_mart_layers(query):
    staging = [
        of("a", 0),
        of("a", 1),
        of("a", 2, None),
        of("unknown"),
        of("a", 3, price=None),
        of("a", run_id="stray"),
    ]
    assert values(
        query("mart_row_counts", runs=[run("r1"), run("r2")], staging=staging)
    ) == [
        ("r1", 5, 4, 3, 2, 1, 2, False),
        ("r2", 0, 0, 0, 0, 0, 2, True),
        ("stray", 1, 1, 1, 1, 1, 2, False),
    ]


def test_quality_by_run_at_boundary_values(query):
    staging = [
        of("a", 0, -50, None),
        of("a", 1, 50, None),
        of("b", 2, 50.01, None),
        of("b", -1, None, None),
    ]
    assert values(
        query("quality_by_run", runs=[run(), run("empty", 0, "error")], staging=staging)
    ) == [
        ("empty", "error", 0, 0, 0, 0, 3, 4),
        ("r1", "success", 4, 0, 2, 2, 1, 3),
    ]


def test_missing_location_reports_last_successful_run(query):
    runs = [run("r0", -2), run("r1", -1), run("failed", 0, "error"), run("r2", 1)]
    staging = [
        of("a", 0, None, None, "r2"),
        *(of("b", run_id=run_id) for run_id in ("r0", "r1", "failed")),
    ]
    locations = [*map(location, "abc"), location("d", is_active=None)]
    assert values(
        query("missing_locations", runs=runs, staging=staging, locations=locations)
    ) == [
        ("b", "B", "North", "r1", utc(-1)),
        ("c", "C", "North", None, None),
    ]


BATCH = [
    *[of("a", 0, load_seq=1)] * 3,
    of("a", 1, None, load_seq=2, source_url=""),
    of("a", 1, load_seq=3),
    *[of("A", None, run_id="unknown", load_seq=4)] * 2,
    of(None, 5, None, None, None, load_seq=5),
]


def test_counts_row_violations_per_row_and_key_violations_per_key(query):
    counts = dict(
        values(query("constraint_violations", staging=[of("a", 0)], corrections=BATCH))
    )
    assert len(counts) == 13
    assert {name: count for name, count in counts.items() if count} == {
        "not_null_run_id": 1,
        "not_null_location_id": 1,
        "not_null_forecast_time": 2,
        "known_run": 2,
        "known_location": 2,
        "priced_has_temperature": 1,
        "key_unique_in_batch": 2,
        "key_not_yet_staged": 1,
    }


def test_duplicate_keys_conflict_only_if_values_differ(query):
    assert values(
        query(
            "duplicate_hour_keys", staging=[of("a", 0), of("a", 2)], corrections=BATCH
        )
    ) == [
        ("r1", "a", at_hour(0), 4, True, 1, 1),
        ("r1", "a", at_hour(1), 2, False, 2, 2),
    ]


DUPLICATE_NAME_LOCATIONS = [
    location(key, location_name=name) for key, name in zip("abcd", ["Õ", "Z", "Z", "A"])
]


def test_savings_ranking_breaks_ties_by_name_then_id(query):
    staging = [*map(of, "abc"), of("d", 0, 10, -200), of("d", 24, 0)]
    ranking_df = query(
        "savings_ranking", staging=staging, locations=DUPLICATE_NAME_LOCATIONS
    )
    assert values(
        ranking_df,
        "date_label",
        "position",
        "location_id",
        "savings_eur",
        "avg_price_eur_kwh",
    ) == [
        ("15.01.2026", 1, "b", 1, 0.2),
        ("15.01.2026", 2, "c", 1, 0.2),
        ("15.01.2026", 3, "a", 1, 0.2),
        ("15.01.2026", 4, "d", -1, -0.2),
        ("16.01.2026", 1, "d", 0, 0.2),
    ]


def test_unpivoted_activities_share_position_and_keep_zero_hours(query):
    staging = [of("a", 0, 0), of("c", 0, 30), of("d")]
    result_df = query(
        "action_hours_long", staging=staging, locations=DUPLICATE_NAME_LOCATIONS
    )
    assert values(
        result_df,
        "position",
        "location_id",
        "activity",
        "hours",
        "total_hours",
        "date_label",
    ) == [
        (1, "c", "Küte", 0, 1, "15.01"),
        (1, "c", "Ventilatsioon", 1, 1, "15.01"),
        (2, "a", "Küte", 1, 1, "15.01"),
        (2, "a", "Ventilatsioon", 0, 1, "15.01"),
        (3, "d", "Küte", 0, 0, "15.01"),
        (3, "d", "Ventilatsioon", 0, 0, "15.01"),
    ]


def test_cost_breakdown_sums_to_total_after_rounding(query):
    staging = [of("a", 0, 0, 1), of("a", 1, 10, 1), of("b", 0, 10, -1)]
    assert values(query("cost_breakdown", staging=staging).drop("forecast_date")) == [
        ("a", "Reeglipõhine kulu", 0.01, 0.01),
        ("a", "Sääst", 0, 0.01),
        ("b", "Reeglipõhine kulu", 0, -0.01),
        ("b", "Sääst", -0.01, -0.01),
    ]


DISPLAY_ORDER_LOCATIONS = [
    *DUPLICATE_NAME_LOCATIONS[:3],
    location("d", display_order=None),
    location("e", display_order=1, is_active=False),
]


def test_location_options_include_inactive_locations_with_hourly_data(query):
    staging = [*map(of, "abcde"), of("f", price=None)]
    options_df = query(
        "location_options",
        staging=staging,
        locations=[*DISPLAY_ORDER_LOCATIONS, location("f")],
    )
    assert values(options_df, "position", "location_id") == list(enumerate("ebcad", 1))


def test_active_locations_are_numbered_in_display_order(query):
    result_df = query(
        "active_locations",
        locations=[*DISPLAY_ORDER_LOCATIONS, location("f", is_active=None)],
    )
    assert values(result_df, "position", "location_id") == list(enumerate("bcad", 1))


def test_available_dates_count_only_locations_with_valid_hourly_data(query):
    dates_df = query("available_dates", staging=[*TWO_DAYS, of("unknown", 48)])
    assert listed(dates_df) == [(TODAY, "15.01.2026", 2), (day(1), "16.01.2026", 1)]


def test_daily_feed_is_sorted_and_risk_levels_start_at_six_and_twelve_hours(query):
    daily_demand = [("a", 0, 12), ("b", 1, 11), ("c", 0, 6), ("d", 0, 5)]
    staging = [
        of(key, 24 * day_offset + time, 0)
        for key, day_offset, hours in daily_demand
        for time in range(hours)
    ]
    assert listed(
        query("daily_feed", staging=staging, locations=DUPLICATE_NAME_LOCATIONS),
        "location_id",
        "weather_risk_level",
    ) == [
        ("d", "Madal energiavajadus"),
        ("c", "Mõõdukas energiavajadus"),
        ("b", "Mõõdukas energiavajadus"),
        ("a", "Kõrgem energiavajadus"),
    ]
