"""Tests for write conflicts, where a concurrent job commits between a job's write and publish steps."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from spotheat import Warehouse
from spotheat.errors import ConcurrentUpdate
from spotheat.jobs.publishing import redone_on_conflict
from spotheat.jobs.transform import transform
from spotheat.tables import (
    ARCHIVE,
    INCOMING_CORRECTIONS,
    DAILY,
    LOCATIONS,
    RUNS,
    STAGING,
)
from tests.rows import (
    create_df,
    hour,
    location,
    reopen_warehouse,
    run,
    publish_tables,
    values,
)


@pytest.fixture
def loaded(warehouse):
    runs = [run("old", 1), run("r1", 2)]
    staging_rows = [hour(9, run_id="old"), hour(9)]
    publish_tables(
        warehouse, {RUNS: runs, LOCATIONS: [location()], STAGING: staging_rows}
    )
    return warehouse


@pytest.fixture
def overtake(monkeypatch):
    """Return a function that schedules a concurrent job to run to completion just before a table's next publish."""

    def inject_concurrent_job(table, concurrent_job) -> None:
        original_publish = Warehouse.publish

        def publish_after_concurrent_job(self, *drafts, **options):
            if any(draft.name == table.name for draft in drafts):
                monkeypatch.setattr(Warehouse, "publish", original_publish)
                concurrent_job(reopen_warehouse(self))
            original_publish(self, *drafts, **options)

        monkeypatch.setattr(Warehouse, "publish", publish_after_concurrent_job)

    return inject_concurrent_job


def make_price_correction(price, time=9, run_id="r1"):
    return create_df(
        INCOMING_CORRECTIONS, [hour(time, price=price, run_id=run_id, load_seq=1)]
    )


@pytest.mark.parametrize(("failure", "tries"), [(ConcurrentUpdate, 10), (KeyError, 1)])
def test_retries_only_conflicts_up_to_max_attempts(warehouse, failure, tries):
    job = Mock(side_effect=failure)
    with pytest.raises(failure):
        redone_on_conflict(job)(warehouse)
    assert job.call_count == tries
