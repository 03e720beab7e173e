"""Tests for the event-sourced run ledger and concurrent loads. All responses are synthetic."""

from __future__ import annotations

import datetime as dt
import threading
from unittest.mock import Mock

import pytest

from spotheat import Warehouse, tables
from spotheat.errors import ConcurrentUpdate, RunsTakenOver
from spotheat.jobs import upkeep
from spotheat.jobs.loads import Load, refresh_ledger, record, run_events
from spotheat.jobs.publishing import publish_atomically
from spotheat.operators import ledger
from spotheat.sources.run_log import RunLog
from spotheat.tables import LOCATIONS, RUNS, STAGING, TRACKED_RUNS
from tests.rows import (
    forecast,
    make_forecast_payload,
    create_df,
    hour,
    listed,
    location,
    prices,
    reopen_warehouse,
    run,
    publish_tables,
    utc,
    values,
)

OPEN_RUN_IDS = ("old", "new")


@pytest.fixture
def waiting(warehouse):
    runs = [
        run("done", -1),
        *(
            run(run_id, start_hour, "running")
            for start_hour, run_id in enumerate(OPEN_RUN_IDS)
        ),
    ]
    publish_tables(
        warehouse,
        {
            RUNS: runs,
            LOCATIONS: [location()],
            STAGING: [hour(9, run_id="old"), hour(9, run_id="done")],
        },
    )
    return warehouse


def answers():
    """Return forecast and price responses for each open run. Each forecast fails once, then succeeds on retry."""
    failed_rows = [
        forecast(n, "busy", run_id=run_id, http_status=503)
        for n, run_id in enumerate(OPEN_RUN_IDS)
    ]
    retry_rows = [
        forecast(10 + n, make_forecast_payload([2], [5]), run_id=run_id, attempt=2)
        for n, run_id in enumerate(OPEN_RUN_IDS)
    ]
    price_rows = [prices({}, run_id) for run_id in OPEN_RUN_IDS]
    return create_df(tables.FORECAST_RESPONSES, failed_rows + retry_rows), create_df(
        tables.PRICE_RESPONSES, price_rows
    )


def make_load_with_runs(warehouse, *run_ids, **options) -> Load:
    load = Load(reopen_warehouse(warehouse), **options)
    load.claim(run_ids or None)
    return load


def get_run_statuses(warehouse) -> dict[str, str]:
    return dict(
        values(
            reopen_warehouse(warehouse).read(RUNS).filter("run_id != 'done'"),
            "run_id",
            "status",
        )
    )


def test_exception_closes_only_runs_claimed_by_failing_load(waiting):
    other_load = make_load_with_runs(waiting, "new")
    with pytest.raises(KeyError), make_load_with_runs(waiting) as load:
        assert load.run_ids == ["old"]
        raise KeyError("broken")
    assert get_run_statuses(waiting) == {"old": "error", "new": "running"}

    other_load.close(
        create_df(
            RUNS,
            [
                run(run_id, message="closed")
                for run_id in (*OPEN_RUN_IDS, "done", "unknown")
            ],
        )
    )
    assert values(reopen_warehouse(waiting).read(RUNS), "run_id", "message") == [
        ("done", None),
        ("new", "closed"),
        ("old", "KeyError: 'broken'"),
    ]


def test_interrupted_load_releases_its_runs(waiting):
    with pytest.raises(KeyboardInterrupt), make_load_with_runs(waiting):
        raise KeyboardInterrupt
    assert make_load_with_runs(waiting).run_ids == ["new", "old"]


def test_concurrent_claims_are_resolved_by_earliest_log_entry(waiting, monkeypatch):
    original_append = RunLog.append
    concurrent_loads = []

    def append_after_concurrent_claim(self, events):
        monkeypatch.setattr(RunLog, "append", original_append)
        concurrent_loads.append(make_load_with_runs(waiting, "new"))
        original_append(self, events)

    monkeypatch.setattr(RunLog, "append", append_after_concurrent_claim)
    assert (make_load_with_runs(waiting).run_ids, concurrent_loads[0].run_ids) == (
        ["old"],
        ["new"],
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [({"lease": dt.timedelta(0)}, {}), ({"name": "same"}, {"name": "same"})],
)
def test_load_cannot_publish_or_close_run_after_losing_lease(waiting, first, second):
    with pytest.raises(RunsTakenOver, match="no longer holds old"), make_load_with_runs(
        waiting, "old", **first
    ) as stale_load:
        assert make_load_with_runs(waiting, "old", **second).run_ids == ["old"]
        stale_load.publish(
            lambda: stale_load.warehouse.replace(
                STAGING, create_df(STAGING, []), ["old"]
            )
        )
    stale_load.close(create_df(RUNS, [run("old")]))
    assert (
        get_run_statuses(waiting)["old"] == "running"
        and reopen_warehouse(waiting).read(STAGING, ["old"]).count() == 1
    )


def test_publish_renews_half_elapsed_lease(waiting, monkeypatch):
    load = make_load_with_runs(waiting, "old", lease=dt.timedelta(hours=2))
    start = dt.datetime.now(dt.UTC)
    monkeypatch.setattr(
        "spotheat.jobs.loads._now", lambda: start + dt.timedelta(hours=1.5)
    )
    load.publish()
    monkeypatch.setattr(
        "spotheat.jobs.loads._now", lambda: start + dt.timedelta(hours=3)
    )
    assert make_load_with_runs(waiting).run_ids == ["new"]


def test_heartbeat_keeps_lease_during_long_step_despite_failed_renewal(
    waiting, monkeypatch
):
    start = dt.datetime.now(dt.UTC)
    failures = [OSError("storage is away")]
    renewed = threading.Event()

    def flaky_record(*args):
        if failures:
            raise failures.pop()
        runs = record(*args)
        renewed.set()
        return runs

    monkeypatch.setattr("spotheat.jobs.loads._HEARTBEATS_PER_LEASE", 72_000)
    with make_load_with_runs(
        waiting, "old", name="patient", lease=dt.timedelta(hours=2)
    ) as load:
        commit = load.warehouse.commit
        monkeypatch.setattr("spotheat.jobs.loads.record", flaky_record)
        monkeypatch.setattr(
            "spotheat.jobs.loads._now", lambda: start + dt.timedelta(hours=1.5)
        )
        assert renewed.wait(120) and load.warehouse.commit == commit
        monkeypatch.setattr(
            "spotheat.jobs.loads._now", lambda: start + dt.timedelta(hours=2.25)
        )
        assert make_load_with_runs(waiting).run_ids == ["new"]
        # The next lease renewal becomes due while the run is being closed.
        monkeypatch.setattr(
            "spotheat.jobs.loads._now", lambda: start + dt.timedelta(hours=3)
        )
        load.close(create_df(RUNS, [run("old")]))
    assert get_run_statuses(waiting)["old"] == "success"
    assert "lease of patient" not in [thread.name for thread in threading.enumerate()]


def test_lease_history_reports_owner_and_end_reason(spark):
    transitions = [
        (0, None, None, "running"),
        (1, "first", "a", "running"),
        (1, "too late", "x", "running"),
        (2, "first", "a", "running"),
        (3, "first", None, "running"),
        (4, "first", "a", "running"),
        (5, "first", "b", "running"),
        (6, "second", "c", "running"),
        (7, "second", None, "error"),
    ]
    events = [
        run(
            status=status,
            revision=revision,
            owner=owner,
            holder=holder,
            entry=entry,
            recorded_at=utc(entry),
        )
        for entry, (revision, owner, holder, status) in enumerate(transitions)
    ]
    events += [
        events[0] | {"run_id": "never held"},
        events[1] | {"run_id": "still held"},
    ]
    assert values(ledger.holds(create_df(tables.RUN_EVENTS, events[::-1] * 2))) == [
        ("r1", 1, "first", utc(1), utc(4), 1, "released"),
        ("r1", 2, "first", utc(5), utc(6), 0, "resumed"),
        ("r1", 3, "first", utc(6), utc(7), 0, "expired"),
        ("r1", 4, "second", utc(7), utc(8), 0, "error"),
        ("still held", 1, "first", utc(1), None, 0, None),
    ]
    assert ledger.holds(create_df(tables.RUN_EVENTS, [])).isEmpty()


def test_next_job_applies_events_appended_by_interrupted_job(waiting):
    close_events = ledger.build_revision_events(
        waiting.read(TRACKED_RUNS).filter("run_id = 'old'"), status="success"
    )
    RunLog(waiting).append(close_events)
    assert get_run_statuses(waiting)["old"] == "running"
    assert (
        make_load_with_runs(waiting).run_ids == ["new"]
        and get_run_statuses(waiting)["old"] == "success"
    )


def test_events_are_append_only_and_invalidated_by_reset(waiting):
    with make_load_with_runs(waiting, "old", name="one") as load:
        load.close(create_df(RUNS, [run("old")]))
    events_df = run_events(waiting).filter("run_id = 'old'").orderBy("revision")
    assert listed(events_df, "status", "owner") == [
        ("running", None),
        ("running", "one"),
        ("success", "one"),
    ]
    record(reopen_warehouse(waiting))
    assert RunLog(waiting).newest() == 2

    RunLog(waiting).append(ledger.build_revision_events(waiting.read(TRACKED_RUNS)))
    upkeep.reset(reopen_warehouse(waiting), create_df(LOCATIONS, [location()]))
    assert refresh_ledger(waiting).isEmpty() and run_events(waiting).isEmpty()


def test_staging_is_rewritten_when_concurrent_job_commits_different_bucketing(
    spark, tmp_path
):
    stale_writer = Warehouse(spark, str(tmp_path))
    first_writer = Warehouse(spark, str(tmp_path), buckets=4)
    publish_tables(first_writer, {RUNS: [run()]})
    publish_atomically(
        stale_writer,
        lambda: stale_writer.replace(STAGING, create_df(STAGING, [hour()]), ["r1"]),
    )
    assert "/bucket=" in stale_writer.folders(STAGING)["r1"][0]


def test_publish_raises_after_exhausting_retries(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse, "publish", Mock(side_effect=ConcurrentUpdate))
    with pytest.raises(ConcurrentUpdate, match="10 times"):
        publish_atomically(warehouse)
