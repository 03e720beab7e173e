"""The run ledger's event log: an append-only Parquet table of status events, also readable as a stream.

Entries are immutable, so any number of loads can append concurrently::

    <warehouse>/staging/run_events/entry=17/part-00000.parquet
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import now

from spotheat.sources.layout import conform_to_schema, empty, enforce_not_null
from spotheat.sources.warehouse import Warehouse
from spotheat.tables import RUN_EVENTS, TRACKED_RUNS

_FOLDER = RUN_EVENTS.name.replace(".", "/")


class RunLog:
    """A warehouse's event log. Each append creates one *entry*; entries are numbered from 1 without gaps."""

    def __init__(self, warehouse: Warehouse, last_known_entry: int = 0) -> None:
        """The search for newer entries starts after ``last_known_entry``, which must exist if nonzero."""
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self._known = last_known_entry

    def newest(self) -> int:
        """Return the latest entry number, or 0 if the log is empty."""
        while self._folder.exists(_entry_path(self._known + 1)):
            self._known += 1
        return self._known

    def append(self, events: DataFrame) -> None:
        """Append ``events``, if any, by writing them to a hidden directory and renaming it atomically."""
        temp_dir = self._folder.fresh_name(f"{_FOLDER}/_unnumbered-")
        observation = Observation()
        df = enforce_not_null(
            conform_to_schema(events, TRACKED_RUNS), TRACKED_RUNS
        ).withColumn("recorded_at", now())
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._folder.path(temp_dir)
        )
        if not observation.get["rows"]:
            return self._folder.discard(temp_dir)
        for entry_id in count(self.newest() + 1):
            with suppress(FileExistsError):
                return self._folder.move(temp_dir, _entry_path(entry_id))

    def read(self, entry_ids: Sequence[int]) -> DataFrame:
        """Read the events in the given entries without listing any other entry directories."""
        if not entry_ids:
            return empty(self._spark, RUN_EVENTS)
        reader = self._spark.read.schema(RUN_EVENTS.schema).option(
            "basePath", self._folder.path(_FOLDER)
        )
        return reader.parquet(
            *(self._folder.path(_entry_path(entry_id)) for entry_id in entry_ids)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future events."""
        self._folder.make(_FOLDER)
        return self._spark.readStream.schema(RUN_EVENTS.schema).parquet(
            self._folder.path(_FOLDER)
        )


def _entry_path(entry_id: int) -> str:
    return f"{_FOLDER}/entry={entry_id}"
