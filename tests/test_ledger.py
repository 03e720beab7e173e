"""Tests for ordering, closing and looking up runs in the ledger."""

from __future__ import annotations

from spotheat.operators import ledger
from spotheat.tables import DASHBOARD_VIEWS, RUNS, STAGING
from tests.rows import create_df, hour, listed, run, utc, values

RUN_HISTORY = [
    run("z", -100),
    run("a", 5),
    run("b", 5),
    run("failed", 6, "error"),
    run("open", 7, "running"),
]


def test_latest_run_is_newest_success_with_ties_broken_by_highest_id(spark):
    runs_df = create_df(RUNS, [*RUN_HISTORY, run("shouting", 8, "SUCCESS")])
    assert values(ledger.get_latest_run(runs_df), "run_id") == ["b"]
    assert values(ledger.get_previous_run(runs_df), "run_id") == ["a"]
    assert listed(ledger.get_recent_runs(runs_df, 3), "run_id") == [
        "shouting",
        "open",
        "failed",
    ]


def test_empty_latest_run_does_not_fall_back_to_older_run(spark):
    staging_df = create_df(STAGING, [hour(run_id="a")])
    assert ledger.filter_to_latest_run(
        staging_df, create_df(RUNS, RUN_HISTORY)
    ).isEmpty()
    assert ledger.filter_to_latest_run(staging_df, create_df(RUNS, [])).isEmpty()


def test_run_order_sorts_by_start_time_and_id_including_pre_epoch_runs(spark):
    runs_df = create_df(
        RUNS, [*RUN_HISTORY, run("ancient", -600_000), run("ancient too", -599_999.5)]
    )
    sorted_run_ids = listed(ledger.run_order(runs_df).orderBy("run_order"), "run_id")
    assert sorted_run_ids == ["ancient", "ancient too", "z", "a", "b", "failed", "open"]


def test_as_of_join_matches_latest_run_at_event_time(spark):
    run_id_by_time = {
        -1000: None,
        -100.01: None,
        -100: "z",
        -30: "z",
        4.99: "z",
        5: "b",
        6.5: "b",
        9000: "b",
    }
    views_df = create_df(
        DASHBOARD_VIEWS, [{"opened_at": utc(time)} for time in run_id_by_time]
    )
    joined_df = ledger.with_run_as_of(
        views_df, "opened_at", create_df(RUNS, RUN_HISTORY)
    )
    assert values(joined_df, "opened_at", "run_id") == [
        (utc(time), run_id) for time, run_id in run_id_by_time.items()
    ]


def test_close_runs_updates_only_existing_open_runs(spark):
    outcomes_df = create_df(
        RUNS, [run(run_id, message="done") for run_id in ("open", "failed", "unknown")]
    )
    closed_df = ledger.close_runs(create_df(RUNS, RUN_HISTORY[3:]), outcomes_df)
    assert values(closed_df, "run_id", "status", "message") == [
        ("failed", "error", None),
        ("open", "success", "done"),
    ]
