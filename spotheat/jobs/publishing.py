"""Optimistic concurrency control for jobs that publish to the same tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import wraps
from typing import Concatenate

from spotheat.errors import ConcurrentUpdate
from spotheat.session import run_concurrently
from spotheat.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Writes the next version of one table. It reads that table only when called, so it is safe to retry.
type Write = Callable[[], Draft]

_MAX_PUBLISH_ATTEMPTS = 10


def publish_atomically(
    warehouse: Warehouse, *writes: Write, confirm: Callable[[], None] = lambda: None
) -> None:
    """Run ``writes`` in parallel and publish them in one commit, preserving concurrent commits from other jobs.

    If another job changed different partitions of a table, the written files are reused. A write is retried only
    if its own partitions changed. Loads never share a run, so concurrent loads each write their hours once.
    ``confirm`` is called before every commit attempt and may raise to abort.
    """
    drafts: list[Draft | None] = [None] * len(writes)
    for _ in range(_MAX_PUBLISH_ATTEMPTS):
        num_buckets = warehouse.buckets
        new_drafts = iter(
            run_concurrently(
                warehouse.spark,
                *(write for write, draft in zip(writes, drafts) if not draft),
            )
        )
        drafts = [draft or next(new_drafts) for draft in drafts]
        confirm()
        warehouse.refresh()
        drafts = [
            (
                _rebase_draft(warehouse, draft)
                if warehouse.buckets == num_buckets
                else None
            )
            for draft in drafts
        ]
        if all(drafts):
            with suppress(ConcurrentUpdate):
                return warehouse.publish(*drafts)
    raise ConcurrentUpdate(
        f"Other jobs got ahead of this one {_MAX_PUBLISH_ATTEMPTS} times in a row."
    )


def redone_on_conflict[**P, T](
    job: Callable[Concatenate[Warehouse, P], T],
) -> Callable[Concatenate[Warehouse, P], T]:
    """Retry the decorated job from the latest commit if another job publishes one of its tables first.

    Use this for jobs whose writes depend on each other or on existing table contents, and so cannot be retried
    individually. The job must re-read the warehouse on each attempt. Output from a failed attempt is never published.
    """

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args: P.args, **kwargs: P.kwargs) -> T:
        for _ in range(_MAX_PUBLISH_ATTEMPTS - 1):
            try:
                return job(warehouse, *args, **kwargs)
            except ConcurrentUpdate as conflict:
                log.info("%s Starting again.", conflict)
                warehouse.refresh()
        return job(warehouse, *args, **kwargs)

    return wrapper


def _rebase_draft(warehouse: Warehouse, draft: Draft) -> Draft | None:
    """Rebase ``draft`` onto the current table state, or return None if another job changed the same partitions."""
    current = warehouse.partitions(draft.name)
    changed = set(draft.changed_partitions)
    if changed.intersection(
        Draft(draft.name, draft.before, current or {}).changed_partitions
    ):
        return None
    untouched = {
        label: folders
        for label, folders in (current or {}).items()
        if label not in changed
    }
    return Draft(
        draft.name,
        current,
        untouched
        | {label: draft.after[label] for label in changed & draft.after.keys()},
    )
