"""Register the warehouse in Spark's catalog so that other sessions can query it by name.

The seven tables and four latest-run views are registered in the ``staging``, ``mart`` and ``quality`` namespaces.
No data is copied. Each table is backed by an external table in the ``warehouse_files`` namespace, with one
partition per published directory, and is exposed as a view over the current partitions. Publishing first adds the
new partitions, which no view references yet, and then replaces the view. Each table therefore changes atomically,
and readers never need to refresh. Expired partitions are dropped from the catalog, so a DataFrame created from a
table name is valid for ``RETAINED_COMMITS`` commits; after that, query the table again.

With Spark's built-in catalog, the tables are visible to all sessions of one application; with a shared metastore,
to all applications.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import warnings
from typing import TYPE_CHECKING
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spotheat import tables
from spotheat.errors import DataWarning, JobError
from spotheat.tables import Table

if TYPE_CHECKING:
    from spotheat.sources.warehouse import Warehouse

LATEST_RUN_VIEW = "mart.latest_pipeline_run"
LATEST_VIEW_BY_TABLE = {
    tables.FACT: "mart.latest_weather_forecast",
    tables.HOURLY: "mart.latest_hourly_weather_score",
    tables.DAILY: "mart.latest_daily_weather_summary",
}
VIEWS = (LATEST_RUN_VIEW, *LATEST_VIEW_BY_TABLE.values())
ALL_NAMES = (*(table.name for table in tables.CORE_TABLES), *VIEWS)

# Retention window: readers within it keep their catalog partitions, and a running stream won't delete their files.
RETAINED_COMMITS = 24

# Skip the directory scan for expired partitions until a table has more superseded partitions than this.
_TOLERATED_PARTITIONS = 256
_FILES = "warehouse_files"
# Contains one marker directory for each prefix the warehouse is registered under.
_PREFIXES = "_names"
_catalog_lock = threading.Lock()


def register_tables(
    warehouse: Warehouse, prefix: str = "", replace: bool = False
) -> list[str]:
    """Register the published tables in the catalog and return their names. This is idempotent.

    The registration is persisted in the warehouse, so later jobs in any process keep the catalog in sync.
    ``prefix`` is prepended to each namespace to distinguish multiple warehouses. Names already registered
    to another warehouse are only overwritten if ``replace`` is set.
    """
    if not re.fullmatch(r"([a-z_][a-z0-9_]*)?", prefix):
        raise JobError(
            f"A prefix consists of lower-case letters, digits and underscores, unlike {prefix!r}."
        )
    with _catalog_lock:
        registration = _Names(warehouse, prefix)
        if (other_root := registration.other_warehouse()) and not replace:
            raise JobError(
                f"The names already show {other_root}. Choose a prefix, or replace them."
            )
        registration.show(since=None)
    return [prefix + name for name in ALL_NAMES]


def sync_catalog(warehouse: Warehouse) -> None:
    """Update the warehouse's catalog entries, if any, to its latest commit.

    The data is already published, so a catalog failure only emits a warning. The next publish catches up.
    """
    for marker in (
        warehouse.folder.children(_PREFIXES)
        if warehouse.folder.exists(_PREFIXES)
        else []
    ):
        try:
            with _catalog_lock:
                registration = _Names(warehouse, marker.removeprefix("prefix="))
                if not registration.other_warehouse():
                    registration.show(since=registration.shown.get("commit"))
        except (PySparkException, Py4JJavaError) as error:
            warnings.warn(
                f"The catalog still shows an earlier state: {error}",
                DataWarning,
                stacklevel=2,
            )


class _Names:
    """Catalog entries for one prefix. The ``warehouse_files`` namespace comment stores their warehouse and commit."""

    def __init__(self, warehouse: Warehouse, prefix: str) -> None:
        self._warehouse = warehouse.preview()
        self._prefix = prefix
        self._sql = warehouse.spark.sql
        catalog = warehouse.spark.catalog
        namespace = prefix + _FILES
        self.shown = json.loads(
            catalog.databaseExists(namespace)
            and catalog.getDatabase(namespace).description
            or "{}"
        )

    def other_warehouse(self) -> str | None:
        root = self.shown.get("warehouse")
        return None if root == self._warehouse.folder.absolute_root else root

    def show(self, since: int | None) -> None:
        """Register all tables and views, or those changed ``since`` a commit. Repeat after concurrent commits."""
        warehouse = self._warehouse
        if since is None:
            for db in {_FILES, *(name.partition(".")[0] for name in ALL_NAMES)}:
                self._sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {self._prefix}{db} LOCATION {self._empty_folder(db)}"
                )
        warehouse.refresh()
        while since != warehouse.commit:
            changed = [
                table
                for table in tables.CORE_TABLES
                if since is None or warehouse.changed_since(table, since)
            ]
            previous_partitions = {table: self._add_folders(table) for table in changed}
            for table in changed:
                self._define_view(table.name, table, warehouse.folders(table))
            if {tables.RUNS, *tables.MARTS}.intersection(changed):
                self._define_latest_views()
            for table, partitions in previous_partitions.items():
                self._forget_superseded(table, partitions)
            since = warehouse.commit
            metadata = json.dumps(
                {"warehouse": warehouse.folder.absolute_root, "commit": since}
            )
            self._sql(
                f"COMMENT ON NAMESPACE {self._prefix}{_FILES} IS {_sql_literal(metadata)}"
            )
            warehouse.refresh()

    def _add_folders(self, table: Table) -> dict[str, str]:
        """Add the table's current directories as partitions. Return the pre-existing partitions, keyed by digest."""
        external_table = self._files_of(table)
        partition_cols = [table.partitioning.column] if table.partitioning else []
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toNullable().toDDL()}, folder STRING) USING parquet"
            f" PARTITIONED BY ({', '.join([*partition_cols, 'folder'])}) LOCATION {self._empty_folder(table.name)}"
        )
        existing = {
            name.rpartition("=")[2]: name
            for (name,) in self._sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        clauses = []
        for value, paths in self._warehouse.folders(table).items():
            spec = "".join(
                f"{column} = {_sql_literal(value) if value else 'NULL'}, "
                for column in partition_cols
            )
            missing = (path for path in paths if _digest(path) not in existing)
            clauses += [
                f"PARTITION ({spec}folder = '{_digest(path)}') LOCATION {self._uri(path)}"
                for path in missing
            ]
        if clauses:
            self._sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        return existing

    def _forget_superseded(self, table: Table, partitions: dict[str, str]) -> None:
        """Drop the ``partitions`` that no retained commit references. The table is external, so files are kept."""
        snapshot = self._warehouse.preview()
        # Another process may have registered some of these partitions for a later commit than the one being synced.
        snapshot.refresh()
        superseded = partitions.keys() - {
            _digest(path)
            for paths in snapshot.folders(table).values()
            for path in paths
        }
        if len(superseded) <= _TOLERATED_PARTITIONS:
            return
        retained = set(snapshot.unused_folders(table)).difference(
            snapshot.unused_folders(table, RETAINED_COMMITS)
        )
        if clauses := [
            _partition_clause(partitions[digest])
            for digest in superseded.difference(map(_digest, retained))
        ]:
            self._sql(
                f"ALTER TABLE {self._files_of(table)} DROP IF EXISTS {', '.join(clauses)}"
            )

    def _define_view(
        self, name: str, table: Table, folders: dict[str, list[str]]
    ) -> None:
        select_exprs = {column: column for column in table.columns}
        if table.partitioning and "" in folders:
            # The catalog stores an empty partition value as null.
            select_exprs[table.partitioning.column] = "coalesce({0}, '') AS {0}".format(
                table.partitioning.column
            )
        digests_sql = ", ".join(
            f"'{_digest(path)}'" for paths in folders.values() for path in paths
        )
        self._sql(
            f"CREATE OR REPLACE VIEW {self._prefix}{name} AS SELECT {', '.join(select_exprs.values())}"
            f" FROM {self._files_of(table)} WHERE {f'folder IN ({digests_sql})' if digests_sql else 'false'}"
        )

    def _define_latest_views(self) -> None:
        """Create the latest-run views. Mart views prune to that run's partitions to avoid listing other directories."""
        self._sql(
            f"CREATE OR REPLACE VIEW {self._prefix}{LATEST_RUN_VIEW} AS SELECT * FROM {self._prefix}{tables.RUNS.name}"
            " WHERE status = 'success' ORDER BY fetched_at DESC, run_id DESC LIMIT 1"
        )
        latest_ids = {
            run.run_id
            for run in self._sql(
                f"SELECT run_id FROM {self._prefix}{LATEST_RUN_VIEW}"
            ).collect()
        }
        for mart, name in LATEST_VIEW_BY_TABLE.items():
            folders = self._warehouse.folders(mart)
            self._define_view(
                name,
                mart,
                {run_id: folders[run_id] for run_id in latest_ids & folders.keys()},
            )

    def _files_of(self, table: Table) -> str:
        """Return the backing external table's name, which is unique per warehouse and table schema."""
        fingerprint = _digest(
            self._warehouse.folder.absolute_root + table.schema.simpleString()
        )
        return f"{self._prefix}{_FILES}.{table.short_name}_{fingerprint}"

    def _empty_folder(self, name: str) -> str:
        """Create a placeholder location for a catalog object, so that dropping the object never deletes data."""
        relative_path = f"{_PREFIXES}/prefix={self._prefix}/{name}"
        self._warehouse.folder.make(relative_path)
        return self._uri(self._warehouse.folder.path(relative_path))

    def _uri(self, path: str) -> str:
        folder = self._warehouse.folder
        return _sql_literal(folder.absolute_root + path.removeprefix(folder.root))


def _partition_clause(partition: str) -> str:
    """The SQL for a partition as ``SHOW PARTITIONS`` lists it. Not every catalog finds one by its last level alone."""
    key_values = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_literal(unquote(value))}' for name, value in key_values)})"


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=8).hexdigest()


def _sql_literal(text: str) -> str:
    """Return a SQL string literal, escaping quotes, backslashes and the ``$`` of ``${variable}`` substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
