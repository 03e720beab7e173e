"""Read Parquet input tables from a directory using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotheat import tables
from spotheat.session import new_scratch_path
from spotheat.sources.files import Folder
from spotheat.sources.layout import validate_schema
from spotheat.sources.warehouse import Warehouse
from spotheat.tables import Table


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.folder).exists(_file_name(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Skips inference, so no file is opened until an action runs."""
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{_file_name(table)}"
        )

    def read_checked(self, table: Table) -> DataFrame:
        """Like ``read``, but first validate the file schema against the declared schema."""
        validate_schema(
            self.spark.read.parquet(f"{self.folder}/{_file_name(table)}"), table
        )
        return self.read(table)

    def working_copy(
        self, *seed_tables: Table, buckets: int | None = None
    ) -> Warehouse:
        """Create a scratch warehouse on shared storage with ``seed_tables`` initialized from these inputs."""
        seed_data = {table: self.read(table) for table in seed_tables}
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), seed_data, buckets
        )

    @property
    def runs(self) -> DataFrame:
        return self.read(tables.RUNS)

    @property
    def staging(self) -> DataFrame:
        return self.read(tables.STAGING)

    @property
    def locations(self) -> DataFrame:
        return self.read(tables.LOCATIONS)

    @property
    def location_list(self) -> DataFrame:
        return self.read(tables.LOCATION_LIST)

    @property
    def forecast_responses(self) -> DataFrame:
        return self.read(tables.FORECAST_RESPONSES)

    @property
    def price_responses(self) -> DataFrame:
        return self.read(tables.PRICE_RESPONSES)

    @property
    def corrections(self) -> DataFrame:
        return self.read(tables.INCOMING_CORRECTIONS)

    @property
    def scenario_plans(self) -> DataFrame:
        return self.read(tables.SCENARIO_PLANS)

    @property
    def dashboard_views(self) -> DataFrame:
        return self.read(tables.DASHBOARD_VIEWS)


def _file_name(table: Table) -> str:
    return f"{table.short_name}.parquet"
