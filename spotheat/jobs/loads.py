"""Event-sourced run ledger that supports concurrent loads and streaming consumers.

Jobs never update the ledger directly. They append an event with a run's next state and ``revision``, and the
ledger table is materialized from those events. If two jobs write the same revision of a run, the first write wins
and the second is ignored. This rule resolves both concurrent claims and concurrent closes of a run.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import uuid
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spotheat.errors import ConcurrentUpdate, RunsTakenOver
from spotheat.functions.labels import ERROR, RUNNING
from spotheat.jobs.publishing import Write, publish_atomically
from spotheat.operators import ledger
from spotheat.sources.layout import conform_to_schema, empty
from spotheat.sources.run_log import RunLog
from spotheat.sources.warehouse import Warehouse
from spotheat.tables import RUN_EVENTS, RUNS, TRACKED_RUNS

log = logging.getLogger(__name__)

DEFAULT_LEASE = dt.timedelta(hours=2)

# Renewal is due halfway through the lease, which leaves several heartbeats to retry a failed renewal.
_HEARTBEATS_PER_LEASE = 16
# Progress keys: the last log entry applied to the ledger table, and the last one invalidated by a reset.
_REDUCED, _VOID = "ledger entries", "ledger reset"


def refresh_ledger(warehouse: Warehouse) -> DataFrame:
    """Refresh to the latest commit, apply any pending events to the ledger and return it.

    Only pending events are read. Any job can apply another job's events, so nothing is lost if a job stops
    right after appending them.
    """
    while True:
        warehouse.refresh()
        last_applied = max(warehouse.progress(_REDUCED), 0)
        run_log = RunLog(warehouse, last_applied)
        runs = warehouse.read(TRACKED_RUNS)
        if not (entries := range(last_applied + 1, run_log.newest() + 1)):
            return runs
        states = ledger.get_current_states(
            conform_to_schema(runs, RUN_EVENTS).union(run_log.read(entries))
        )
        with suppress(ConcurrentUpdate):
            warehouse.publish(
                warehouse.replace(TRACKED_RUNS, states, clustered=True),
                progress={_REDUCED: entries[-1]},
            )


def record(warehouse: Warehouse, events: DataFrame | None = None) -> DataFrame:
    """Append ``events`` and return the updated ledger. Also backfill an initial event for each imported run."""
    initial_events = (
        warehouse.read(TRACKED_RUNS)
        .filter(col("revision").isNull())
        .withColumn("revision", lit(0))
    )
    run_log = RunLog(warehouse, max(warehouse.progress(_REDUCED), 0))
    run_log.append(
        initial_events
        if events is None
        else initial_events.union(conform_to_schema(events, TRACKED_RUNS))
    )
    return refresh_ledger(warehouse)


def merge_ledger_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Merge entries from an external ledger into this one. Entries may be duplicated or out of order."""
    return record(
        warehouse, ledger.build_events_from_entries(refresh_ledger(warehouse), entries)
    )


def run_events(warehouse: Warehouse) -> DataFrame:
    """Return all events since the last reset: which load opened, claimed, released or closed each run, and when."""
    run_log = RunLog(warehouse, max(warehouse.progress(_REDUCED), 0))
    return run_log.read(
        range(max(warehouse.progress(_VOID), 0) + 1, run_log.newest() + 1)
    )


def get_ledger_reset_progress(warehouse: Warehouse) -> dict[str, int]:
    """Return the progress markers to publish with a truncated ledger so that earlier events are not replayed."""
    return dict.fromkeys(
        (_REDUCED, _VOID),
        RunLog(warehouse, max(warehouse.progress(_REDUCED), 0)).newest(),
    )


class Load:
    """A job's exclusive lease on open runs. Only this load fetches, stores and closes them; other loads skip them.

    Use it as a context manager. If the block raises, any runs still held are closed as errors with the
    exception message. On a normal exit or an interrupt, they are released and stay open.

    A killed process can do neither. Its runs become claimable when the ``lease`` expires, or immediately for a new
    load with the same ``name``. If the old load is still alive, it raises ``RunsTakenOver`` instead of publishing.
    A heartbeat thread renews the lease inside the block, so the lease can be much shorter than the longest step.
    Each load needs its own ``Warehouse`` instance.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str | None = None,
        lease: dt.timedelta = DEFAULT_LEASE,
    ) -> None:
        self._token, self._lease = uuid.uuid4().hex, lease
        self.warehouse, self.name = warehouse, name or f"load-{self._token[:8]}"
        self.runs: DataFrame = empty(warehouse.spark, RUNS)
        self.run_ids: list[str] = []
        self._renewal_due = _now() + lease / 2
        self._ledger_seen = warehouse.folders(RUNS)
        # Held from reading a run's revision until writing the next; otherwise a renewal could override a close.
        self._revising = threading.Lock()

    def __enter__(self) -> Load:
        self._leaving = threading.Event()
        self._heartbeat = threading.Thread(
            target=self._keep_renewing, name=f"lease of {self.name}", daemon=True
        )
        self._heartbeat.start()
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: object,
    ) -> None:
        self._leaving.set()
        self._heartbeat.join()
        if error is None:
            return self.release() if self.run_ids else None
        try:
            if isinstance(error, Exception) and not isinstance(
                error, InterruptedError | RunsTakenOver
            ):
                outcome = {
                    "status": lit(ERROR),
                    "message": lit(f"{kind.__name__}: {error}"),
                }
                self.close(self._held().withColumns(outcome))
            else:
                self.release()
        except Exception:
            log.exception(
                "Load %s could not give up its runs. They are free once its lease ends.",
                self.name,
            )

    def open(self, runs: DataFrame) -> None:
        """Register the open runs in ``runs`` under this load. Runs already in the ledger are claimed instead."""
        with self._revising:
            known_runs = refresh_ledger(self.warehouse)
            new_runs = conform_to_schema(
                ledger.unknown(ledger.get_open_runs(runs), known_runs), TRACKED_RUNS
            )
            self._hold(
                new_runs.union(
                    self._free(known_runs).join(
                        runs.select("run_id"), "run_id", "left_semi"
                    )
                )
            )

    def claim(
        self, run_ids: Collection[str] | None = None, limit: int | None = None
    ) -> None:
        """Claim open runs that no other load holds, optionally restricted to ``run_ids`` and the oldest ``limit``."""
        with self._revising:
            claimable = self._free(refresh_ledger(self.warehouse))
            if run_ids is not None:
                claimable = claimable.filter(col("run_id").isin(list(run_ids)))
            self._hold(
                claimable
                if limit is None
                else claimable.orderBy("fetched_at", "run_id").limit(limit)
            )

    def resume(self) -> None:
        """Reclaim the runs left open by a stopped load with the same name."""
        with self._revising:
            self._hold(
                ledger.get_open_runs(refresh_ledger(self.warehouse)).filter(
                    col("owner") == self.name
                )
            )

    def publish(self, *writes: Write) -> None:
        """Publish ``writes`` in one commit, provided this load still holds all of its runs."""
        publish_atomically(self.warehouse, *writes, confirm=self._confirm)

    def close(self, outcomes: DataFrame) -> None:
        """Close this load's runs with the ``status`` and ``message`` in ``outcomes``. Other runs are unchanged."""
        with self._revising:
            self._let_go(
                ledger.close_runs(self._held(), outcomes).filter(
                    col("status") != RUNNING
                )
            )

    def release(self) -> None:
        """Release the runs, leaving them open for any load to claim."""
        with self._revising:
            self._let_go(self._held())

    def _keep_renewing(self) -> None:
        """Renew the lease periodically, using a separate ``Warehouse`` to keep the load's snapshot stable mid-step."""
        while self._lease and not self._leaving.wait(
            self._lease.total_seconds() / _HEARTBEATS_PER_LEASE
        ):
            try:
                with self._revising:
                    if self.run_ids and (now := _now()) >= self._renewal_due:
                        renewal_warehouse = Warehouse(
                            self.warehouse.spark, self.warehouse.folder.root
                        )
                        held_runs = refresh_ledger(renewal_warehouse).filter(
                            col("holder") == self._token
                        )
                        record(
                            renewal_warehouse,
                            ledger.build_revision_events(
                                held_runs, held_until=now + self._lease
                            ),
                        )
                        self._renewal_due = now + self._lease / 2
            except Exception:
                log.exception(
                    "Load %s could not renew its lease, and will try again.", self.name
                )

    def _confirm(self) -> None:
        with self._revising:
            expected_ids = set(self.run_ids)
            held_runs = self._held()
            if _now() >= self._renewal_due:
                self._renewal_due = _now() + self._lease / 2
                self._hold(held_runs)
            elif self.warehouse.folders(RUNS) != self._ledger_seen:
                self._remember(held_runs)
        if lost_ids := sorted(expected_ids - set(self.run_ids)):
            raise RunsTakenOver(
                f"Load {self.name} no longer holds {', '.join(lost_ids)}."
            )

    def _held(self) -> DataFrame:
        return refresh_ledger(self.warehouse).filter(col("holder") == self._token)

    def _free(self, runs: DataFrame) -> DataFrame:
        return ledger.get_claimable_runs(runs, self.name, lit(_now()))

    def _hold(self, runs: DataFrame) -> None:
        self._record(
            ledger.build_revision_events(
                runs,
                owner=self.name,
                holder=self._token,
                held_until=_now() + self._lease,
            )
        )
        log.info("Load %s holds %d open runs.", self.name, len(self.run_ids))

    def _let_go(self, runs: DataFrame) -> None:
        self._record(ledger.build_revision_events(runs, holder=None, held_until=None))

    def _record(self, events: DataFrame) -> None:
        self._remember(
            record(self.warehouse, events).filter(col("holder") == self._token)
        )

    def _remember(self, held_runs: DataFrame) -> None:
        """Cache this load's few ledger rows on the driver so they stay readable regardless of later commits."""
        rows, self._ledger_seen = held_runs.select(
            RUNS.columns
        ).toArrow(), self.warehouse.folders(RUNS)
        self.runs = self.warehouse.spark.createDataFrame(rows, RUNS.schema.toNullable())
        self.run_ids = sorted(rows["run_id"].to_pylist())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)
