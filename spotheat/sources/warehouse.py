"""Parquet tables with atomic multi-table commits.

A job writes its results to new folders, then publishes one small commit file that lists the folders
of every table. Readers use the latest commit, so they never see partial writes from an interrupted
job. No folder is ever overwritten::

    <root>/mart/daily_weather_summary/version=v3f9c.../run_id=.../bucket=2/part-00000.parquet
    <root>/_commits/0000000007.json

The ``bucket`` level exists only in a warehouse with more than one location bucket.
"""

from __future__ import annotations

import copy
import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from spotheat.errors import ConcurrentUpdate
from spotheat.session import FILE_COMPRESSION, UNSORTED_WRITES, set_defaults
from spotheat.sources.files import Folder
from spotheat.sources.gathering import rebalance
from spotheat.sources.layout import conform_to_schema, empty, enforce_not_null
from spotheat.sources.names import sync_catalog
from spotheat.tables import Table, get_location_bucket

# Partition label -> its data folders. An unpartitioned table has the single label "".
type Partitions = dict[str, list[str]]

# The unit a job reads or replaces: a whole partition (label) or one of its location buckets (label, bucket).
type Slice = str | tuple[str, int]

BUCKETS_SETTING = "spark.spotheat.locationBuckets"
MAX_APPENDED_FOLDERS = 8
SMALL_FOLDER_BYTES = 8 << 20
# Hourly data compresses so well that a row group, read by one task, would otherwise hold tens of millions of rows.
ROWS_PER_FILE = 1_000_000

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Draft:
    """An uncommitted table state: written to storage, but invisible to readers until it is published."""

    name: str
    before: Partitions | None
    after: Partitions

    @property
    def changed_partitions(self) -> list[str]:
        before = self.before or {}
        return sorted(
            label
            for label in before | self.after
            if before.get(label) != self.after.get(label)
        )


class Warehouse:
    """A snapshot of the tables under ``root``, as of one commit.

    The snapshot advances only through ``publish`` and ``refresh``, so all reads in between are
    consistent. ``initial`` provides the data for tables that have never been written here. The first
    write to such a table carries all of that data over (copy-on-write), which avoids an upfront copy.

    Partitions that grow with the number of locations are split into ``buckets`` to limit write amplification
    when few locations change. The first commit fixes the bucket count, which defaults to ``BUCKETS_SETTING``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[Table, DataFrame] | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.commit = 0
        self.buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "1"))
        # Post-commit callbacks, called with the changed table names whenever this instance publishes.
        self.listeners: dict[str, Callable[[set[str]], object]] = {
            "names": lambda _: sync_catalog(self)
        }
        # Version folders written by this instance, mapped to their subfolders and to the commit that published them.
        self._written: dict[str, set[str]] = {}
        self._published: dict[str, int] = {}
        self._initial = {table.name: df for table, df in (initial or {}).items()}
        self._tables: dict[str, Partitions] = {}
        self._progress: dict[str, int] = {}
        self.refresh()

    def refresh(self) -> None:
        """Advance to the latest commit. Commit numbers have no gaps, so an exponential search finds it."""
        latest_commit, step = self.commit, 1
        while step:
            if self.folder.exists(_commit_path(latest_commit + step)):
                latest_commit = latest_commit + step
                step = step * 2
            else:
                step //= 2
        if latest_commit != self.commit:
            state = self._state(latest_commit)
            self.commit, self._tables, self._progress = (
                latest_commit,
                state["tables"],
                state["progress"],
            )
            self.buckets = state.get("buckets", 1)

    def has(self, table: Table) -> bool:
        """Return whether the table has been published to this warehouse, even if empty."""
        return table.name in self._tables

    def partitions(self, table_name: str) -> Partitions | None:
        """Return the table's current partition-to-folder mapping, in the format used by ``Draft``."""
        return self._tables.get(table_name)

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the full paths of each partition's current folders, for tools that read the files directly."""
        partitions = self._tables.get(table.name, {})
        return {
            label: [self._path(table, folder) for folder in folders]
            for label, folders in partitions.items()
        }

    def unused_folders(self, table: Table | None = None, retain: int = 1) -> list[str]:
        """List the folders not referenced by the last ``retain`` commits, for one table or all tables.

        These are left over from earlier commits and interrupted jobs, and are safe to delete while no job is running.
        """
        snapshots = (
            self._state(commit)["tables"]
            for commit in range(max(self.commit - retain + 1, 1), self.commit)
        )
        referenced = _get_referenced_folders(self._tables).union(
            *map(_get_referenced_folders, snapshots)
        )
        table_names = [table.name] if table else sorted(self._tables)
        data_folders = (
            leaf
            for name in table_names
            for leaf in self._leaves(_table_folder(name))
            if "=" in leaf
        )
        return [
            self.folder.path(leaf) for leaf in data_folders if leaf not in referenced
        ]

    def reclaim(self, retain: int = 1) -> int:
        """Delete folders published by this instance that the last ``retain`` commits do not reference.

        Returns the number deleted. Unpublished drafts are kept, as are folders written by other processes, which
        are only reported by ``unused_folders``. An interruption leaves every retained commit intact.
        """
        self.refresh()
        oldest = self.commit - max(retain, 1) + 1
        # A folder dropped by a commit is never referenced again, so checking the oldest retained commit is enough.
        referenced = (
            _get_referenced_folders(self._state(oldest)["tables"])
            if oldest > 0
            else set()
        )
        deleted_count = 0
        for version in [
            version for version, commit in self._published.items() if commit < oldest
        ]:
            unused = {
                subfolder
                for subfolder in self._written[version]
                if version + subfolder not in referenced
            }
            self._written[version] -= unused
            for subfolder in unused if self._written[version] else [""]:
                self.folder.discard(version, subfolder)
            if not self._written[version]:
                del self._written[version], self._published[version]
            deleted_count += len(unused)
        return deleted_count

    def stored_size(self, table: Table) -> tuple[int, int]:
        """Return the row count and size in bytes of all the table's files, including unreferenced ones."""
        root = _table_folder(table.name)
        if not self.folder.exists(root):
            return 0, 0
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._path(table)).count(), self.folder.size(root)

    def progress(self, job: str) -> int:
        """Return the last progress marker committed by ``job``, or -1 if there is none."""
        return self._progress.get(job, -1)

    def changed_since(self, table: Table, commit: int) -> list[str]:
        """Return the partitions added, rewritten or removed since ``commit``."""
        snapshot = self._state(commit)["tables"] if commit > 0 else {}
        return Draft(
            table.name, snapshot.get(table.name), self._tables.get(table.name, {})
        ).changed_partitions

    def slices(self, table: Table, df: DataFrame) -> list[Slice]:
        """Return the partitions that ``df`` maps to, or (partition, bucket) pairs if the table is bucketed."""
        if not self._is_divided(table):
            return get_partition_labels(table, df)
        return sorted(
            map(
                tuple,
                df.select(*self._placement(table).values())
                .dropna()
                .distinct()
                .collect(),
            )
        )

    def read(
        self, table: Table, partitions: Collection[Slice] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        if not self._is_inherited(table):
            existing = self._tables.get(table.name, {})
            return self._scan(
                table,
                (
                    existing
                    if partitions is None
                    else _split_by_slices(existing, partitions)[0]
                ),
            )
        df = conform_to_schema(self._initial[table.name], table)
        return (
            df if partitions is None else df.filter(self._falls_into(table, partitions))
        )

    def gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the table's partition and bucket columns.

        Adaptive query execution splits large partitions across tasks and coalesces small ones, which avoids
        both stragglers and writing one file per task in every folder. No sampling is needed.
        """
        return rebalance(
            df, list(self._placement(table).values()), repetitive=table.is_bucketed
        )

    def preview(self, *drafts: Draft) -> Warehouse:
        """Return a snapshot with ``drafts`` applied but not published, to build further drafts on."""
        snapshot = copy.copy(self)
        snapshot._tables = self._tables | {draft.name: draft.after for draft in drafts}
        return snapshot

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Slice] | None = None,
        *,
        clustered: bool = False,
    ) -> Draft:
        """Write a draft that overwrites the whole table, or the given partitions, with ``df``.

        A listed partition that receives no rows ends up empty, and rows for unlisted partitions are
        appended. Set ``clustered`` to skip the shuffle when ``df`` is already clustered by
        partition.
        """
        before = self._tables.get(table.name)
        df = conform_to_schema(df, table)
        if not clustered:
            df = self.gathered(table, df)
        after: Partitions = {}
        if partitions is not None:
            _, after = _split_by_slices(before or {}, partitions)
            if self._is_inherited(table):
                unchanged_df = self.read(table).filter(
                    ~self._falls_into(table, partitions)
                )
                df = self.gathered(table, unchanged_df).union(df)
        for folder in self._write(table, df):
            after.setdefault(_parse_partition_label(folder), []).append(folder)
        return Draft(table.name, before, after)

    def append(
        self, table: Table, df: DataFrame, dropping: Collection[Slice] = ()
    ) -> Draft:
        """Write a draft that drops the partitions in ``dropping`` and appends ``df``.

        Once a slice has ``MAX_APPENDED_FOLDERS`` small folders, they are compacted into one in the same write.
        Larger folders are not rewritten, so the cost of an append does not grow with the table's history.
        """
        _, retained = _split_by_slices(self._tables.get(table.name, {}), dropping)
        to_compact = self._scattered(table, retained)
        draft = self.replace(
            table,
            conform_to_schema(df, table).union(self._scan(table, to_compact)),
            dropping,
        )
        compacted = {name for names in to_compact.values() for name in names}
        after = {
            label: [name for name in names if name not in compacted]
            for label, names in draft.after.items()
        }
        return Draft(
            table.name,
            draft.before,
            {label: names for label, names in after.items() if names},
        )

    def merge(self, table: Table, df: DataFrame) -> Draft:
        """Write a draft that upserts ``df``, which must have one row per key.

        Only the affected slices are rewritten.
        """
        if not self._tables.get(table.name) and not self._is_inherited(table):
            return self.replace(table, df)
        affected_slices = self.slices(table, df) if table.partitioning else None
        unchanged_df = self.read(table, affected_slices).join(
            df.select(table.key), table.key, "left_anti"
        )
        return self.replace(
            table,
            unchanged_df.unionByName(conform_to_schema(df, table)),
            affected_slices,
        )

    def clear(self, keeping: Collection[Table] = ()) -> list[Draft]:
        """Return drafts that truncate every table except those in ``keeping``. No data is written."""
        table_names = (self._tables.keys() | self._initial.keys()) - {
            table.name for table in keeping
        }
        return [Draft(name, self._tables.get(name), {}) for name in table_names]

    def publish(
        self, *drafts: Draft, progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit all drafts together with their ``progress`` markers."""
        expected_buckets = self.buckets
        self.refresh()
        if self.buckets != expected_buckets:
            raise ConcurrentUpdate(
                f"Another job created this warehouse with {self.buckets} location buckets."
            )
        tables = dict(self._tables)
        for draft in drafts:
            if tables.get(draft.name) != draft.before:
                raise ConcurrentUpdate(
                    f"{draft.name} changed while this job was writing it."
                )
            tables[draft.name] = draft.after
        state = {
            "tables": tables,
            "progress": {**self._progress, **(progress or {})},
            "buckets": self.buckets,
        }
        try:
            self.folder.create_text(_commit_path(self.commit + 1), json.dumps(state))
        except FileExistsError:
            self.publish(*drafts, progress=progress)
        else:
            self.commit, self._tables, self._progress = (
                self.commit + 1,
                tables,
                state["progress"],
            )
            for version in self._written.keys() & _get_referenced_folders(
                {draft.name: draft.after for draft in drafts}, _parse_version
            ):
                self._published.setdefault(version, self.commit)
            for listener in self.listeners.values():
                listener({draft.name for draft in drafts})

    def _state(self, commit: int) -> dict:
        return json.loads(self.folder.read_text(_commit_path(commit)))

    def _leaves(self, path: str, depth: int | None = None) -> list[str]:
        """List the leaf data folders under ``path``, or the folders exactly ``depth`` levels down."""
        if depth == 0:
            return [path]
        subfolders = (
            [child for child in self.folder.children(path) if "=" in child]
            if self.folder.exists(path)
            else []
        )
        if not subfolders and depth is None:
            return [path]
        return [
            leaf
            for child in subfolders
            for leaf in self._leaves(f"{path}/{child}", depth and depth - 1)
        ]

    def _scattered(self, table: Table, partitions: Partitions) -> Partitions:
        """Return the small folders of each slice that has reached the compaction threshold."""
        folders_by_slice = defaultdict(list)
        to_compact = {}
        for label, folders in partitions.items():
            for folder in folders:
                folders_by_slice[label, _parse_bucket(folder)].append(folder)
        for (label, _), folders in folders_by_slice.items():
            if len(folders) >= MAX_APPENDED_FOLDERS:
                sizes = {
                    folder: self.folder.size(f"{_table_folder(table.name)}/{folder}")
                    for folder in folders
                }
                small_folders = [
                    folder for folder in folders if sizes[folder] < SMALL_FOLDER_BYTES
                ]
                if len(small_folders) >= MAX_APPENDED_FOLDERS:
                    to_compact.setdefault(label, []).extend(small_folders)
        return to_compact

    def _is_divided(self, table: Table) -> bool:
        return table.is_bucketed and self.buckets > 1

    def _placement(self, table: Table) -> dict[str, Column]:
        """Map the table's partition and bucket column names to the expressions that compute them."""
        partition_exprs = (
            {table.partitioning.column: table.partitioning.label()}
            if table.partitioning
            else {}
        )
        if self._is_divided(table):
            partition_exprs["bucket"] = get_location_bucket(self.buckets)
        return partition_exprs

    def _falls_into(self, table: Table, slices: Collection[Slice]) -> Column:
        labels = [part for part in slices if isinstance(part, str)]
        buckets = [
            "{}/{}".format(*part) for part in slices if not isinstance(part, str)
        ]
        predicate = table.partitioning.label().isin(labels) if labels else lit(False)
        return (
            predicate | concat_ws("/", *self._placement(table).values()).isin(buckets)
            if buckets
            else predicate
        )

    def _is_inherited(self, table: Table) -> bool:
        return table.name in self._initial and not self.has(table)

    def _path(self, table: Table, subfolder: str = "") -> str:
        return self.folder.path(f"{_table_folder(table.name)}/{subfolder}")

    def _scan(self, table: Table, partitions: Partitions) -> DataFrame:
        paths = [
            self._path(table, folder)
            for label in sorted(partitions)
            for folder in partitions[label]
        ]
        if not paths:
            return empty(self.spark, table)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self._path(table)
        )
        df = reader.parquet(*paths).select(table.columns)
        if "" in partitions and table.partitioning and not table.partitioning.derive:
            # Spark reads an empty-string partition value back as null.
            df = df.fillna("", [table.partitioning.column])
        return df

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to a new version folder and return its data folders, relative to the table root."""
        root = f"{_table_folder(table.name)}/"
        partition_exprs = self._placement(table)
        version = self.folder.fresh_name(f"{root}version=v")
        output_df = enforce_not_null(df, table).withColumns(partition_exprs)
        set_defaults(output_df.sparkSession, UNSORTED_WRITES)
        writer = output_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(
            self.folder.path(version),
            partitionBy=list(partition_exprs),
            compression=FILE_COMPRESSION,
        )
        leaves = self._leaves(version, len(partition_exprs))
        if leaves:
            self._written[version] = {leaf.removeprefix(version) for leaf in leaves}
        else:
            self.folder.discard(version)
        return [leaf.removeprefix(root) for leaf in leaves]


def get_partition_labels(table: Table, df: DataFrame) -> list[str]:
    """Return the partitions of ``table`` that ``df`` maps to, as one short label per run, week or month."""
    labels_df = df.select(table.partitioning.label().alias("label")).distinct()
    return sorted(
        row.label for row in labels_df.filter(col("label").isNotNull()).collect()
    )


def _split_by_slices(
    partitions: Partitions, slices: Collection[Slice]
) -> tuple[Partitions, Partitions]:
    """Split the folders in ``partitions`` into those that match ``slices`` and those that do not."""
    requested = set(slices)
    matched = {}
    unmatched = {}
    for label, folders in partitions.items():
        for folder in folders:
            target = (
                matched
                if label in requested or (label, _parse_bucket(folder)) in requested
                else unmatched
            )
            target.setdefault(label, []).append(folder)
    return matched, unmatched


def _get_referenced_folders(
    tables: Mapping[str, Partitions], part: Callable[[str], str] = str
) -> set[str]:
    """Return the folders of ``tables``, or the prefixes extracted by ``part``, relative to the warehouse root."""
    return {
        f"{_table_folder(table_name)}/{part(folder)}"
        for table_name, partitions in tables.items()
        for folders in partitions.values()
        for folder in folders
    }


def _table_folder(table_name: str) -> str:
    return table_name.replace(".", "/")


def _commit_path(commit: int) -> str:
    return f"_commits/{commit:010d}.json"


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_label(folder: str) -> str:
    value = f"{folder}/".split("/")[1].partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _parse_bucket(folder: str) -> int:
    return int(folder.partition("/bucket=")[2] or 0)
