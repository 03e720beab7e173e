"""Schemas, primary keys and partitioning for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spotheat.functions.clock import to_local_date, month_of, week_of

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
DEGREES = DecimalType(9, 4)
CELSIUS = DecimalType(6, 2)
EUROS = DecimalType(10, 2)

HOUR_KEY = ["run_id", "location_id", "forecast_time"]
DAY_KEY = ["run_id", "location_id", "forecast_date"]
LOCATION_HOUR = ["location_id", "forecast_time"]
LOCATION_DAY = ["location_id", "forecast_date"]
RUN_HOUR = ["run_id", "forecast_time"]


@dataclass(frozen=True)
class Partitioning:
    """Directory partitioning by the string column ``column``, computed by ``derive`` if rows lack it."""

    column: str
    derive: Callable[[], Column] | None = None

    def label(self) -> Column:
        """Return each row's partition value. Null derived values map to the partition ``""``."""
        return coalesce(self.derive(), lit("")) if self.derive else col(self.column)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. NOT NULL constraints are enforced on every write."""

    name: str
    fields: list[StructField]
    key: list[str]
    partitioning: Partitioning | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    @property
    def is_bucketed(self) -> bool:
        """Whether partitions grow with the number of locations and are therefore bucketed by ``location_id``."""
        return self.partitioning is not None and "location_id" in self.key

    @property
    def short_name(self) -> str:
        """The unqualified table name, as used for input files."""
        return self.name.rpartition(".")[2]


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type, nullable=True)


def get_location_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of ``location_id``. Using a multiple of ``num_buckets`` subdivides these buckets."""
    return pmod(xxhash64("location_id"), num_buckets)


BY_RUN = Partitioning("run_id")
BY_FORECAST_MONTH = Partitioning(
    "month", lambda: month_of(col("forecast_time").cast("date"))
)
BY_FORECAST_WEEK = Partitioning("week", lambda: week_of("forecast_date"))

# The seven core warehouse tables.

RUNS = Table(
    "staging.load_runs",
    [
        required("run_id", TEXT),
        required("fetched_at", TIMESTAMP),
        required("source_name", TEXT),
        required("forecast_days", INT),
        required("status", TEXT),
        optional("message", TEXT),
    ],
    key=["run_id"],
)

STAGING = Table(
    "staging.weather_hourly_raw",
    [
        required("run_id", TEXT),
        required("location_id", TEXT),
        required("location_name", TEXT),
        required("latitude", DEGREES),
        required("longitude", DEGREES),
        required("forecast_time", TIMESTAMP_NTZ),
        optional("temperature_c", CELSIUS),
        optional("price_eur_mwh", EUROS),
        required("fetched_at", TIMESTAMP),
        required("source_url", TEXT),
    ],
    key=HOUR_KEY,
    partitioning=BY_RUN,
)

LOCATIONS = Table(
    "mart.dim_location",
    [
        required("location_id", TEXT),
        required("location_name", TEXT),
        required("country", TEXT),
        optional("county", TEXT),
        optional("location_type", TEXT),
        required("latitude", DEGREES),
        required("longitude", DEGREES),
        optional("display_order", INT),
        optional("is_active", BOOLEAN),
    ],
    key=["location_id"],
)

FACT = Table(
    "mart.fact_weather_forecast",
    [
        required("run_id", TEXT),
        required("location_id", TEXT),
        required("forecast_time", TIMESTAMP_NTZ),
        required("forecast_date", DATE),
        optional("temperature_c", CELSIUS),
        optional("price_eur_mwh", EUROS),
        required("fetched_at", TIMESTAMP),
    ],
    key=HOUR_KEY,
    partitioning=BY_RUN,
)

HOURLY = Table(
    "mart.hourly_weather_score",
    [
        required("run_id", TEXT),
        required("location_id", TEXT),
        required("location_name", TEXT),
        required("forecast_time", TIMESTAMP_NTZ),
        required("forecast_date", DATE),
        required("forecast_hour", INT),
        optional("temperature_c", CELSIUS),
        optional("price_eur_mwh", EUROS),
        optional("price_eur_kwh", DecimalType(10, 5)),
        required("temperature_score", INT),
        required("combined_score", INT),
        required("suitability_label", TEXT),
        required("main_reason", TEXT),
        # One digit wider than the outside temperature, so that adding the heat gain cannot overflow.
        required("estimated_inside_temp_c", DecimalType(7, 2)),
        required("action_needed", TEXT),
    ],
    key=HOUR_KEY,
    partitioning=BY_RUN,
)

DAILY = Table(
    "mart.daily_weather_summary",
    [
        required("run_id", TEXT),
        required("location_id", TEXT),
        required("location_name", TEXT),
        required("forecast_date", DATE),
        required("forecast_hours", INT),
        optional("avg_temp_c", CELSIUS),
        optional("max_temp_c", CELSIUS),
        required("heating_hours", INT),
        required("ventilation_hours", INT),
        optional("avg_price_eur_mwh", EUROS),
        optional("rule_based_cost_eur", EUROS),
        optional("avg_price_cost_eur", EUROS),
        optional("estimated_savings_eur", EUROS),
        required("weather_risk_level", TEXT),
    ],
    key=DAY_KEY,
    partitioning=BY_RUN,
)

CHECK_RESULTS = Table(
    "quality.test_results",
    [
        required("test_name", TEXT),
        required("status", TEXT),
        required("failed_rows", BIGINT),
        optional("test_run_at", TIMESTAMP),
        required("message", TEXT),
    ],
    key=["test_name"],
)

MARTS = (FACT, HOURLY, DAILY)
CORE_TABLES = (RUNS, STAGING, LOCATIONS, *MARTS, CHECK_RESULTS)

# Staging schema used by the correction jobs. ``last_load_seq`` identifies the correction that supplied a row's
# measures and ``first_load_seq`` the one that inserted it; each is null if an ingest did so instead.
SEQUENCED_STAGING = replace(
    STAGING,
    fields=[
        *STAGING.fields,
        optional("first_load_seq", BIGINT),
        optional("last_load_seq", BIGINT),
    ],
)

# Run ledger schema used by loads. ``revision`` counts a run's changes and is null until its first event. ``owner`` is
# the load that last claimed it. While that load runs, ``holder`` is its lease token and ``held_until`` the expiry.
TRACKED_RUNS = replace(
    RUNS,
    fields=[
        *RUNS.fields,
        optional("revision", INT),
        optional("owner", TEXT),
        optional("holder", TEXT),
        optional("held_until", TIMESTAMP),
    ],
)

# Event log of every run state. ``entry`` numbers the appends in commit order.
RUN_EVENTS = Table(
    "staging.run_events",
    [
        *TRACKED_RUNS.fields,
        required("recorded_at", TIMESTAMP),
        required("entry", BIGINT),
    ],
    key=["run_id", "revision", "entry"],
)

# Input tables.

LOCATION_LIST = Table(
    "landing.location_list",
    [required(field.name, field.dataType) for field in LOCATIONS.fields],
    key=["location_id"],
)

FORECAST_RESPONSES = Table(
    "landing.forecast_responses",
    [
        required("response_id", BIGINT),
        required("run_id", TEXT),
        required("location_id", TEXT),
        required("attempt", INT),
        required("received_at", TIMESTAMP),
        optional("http_status", INT),
        required("source_url", TEXT),
        optional("payload", TEXT),
    ],
    key=["response_id"],
    partitioning=BY_RUN,
)

PRICE_RESPONSES = Table(
    "landing.price_responses",
    [
        required("run_id", TEXT),
        required("received_at", TIMESTAMP),
        optional("http_status", INT),
        optional("payload", TEXT),
    ],
    key=["run_id"],
    partitioning=BY_RUN,
)

INCOMING_CORRECTIONS = Table(
    "landing.weather_hourly_incoming",
    [
        required("load_seq", BIGINT),
        *(optional(field.name, field.dataType) for field in STAGING.fields),
    ],
    key=["load_seq"],
)

SCENARIO_PLANS = Table(
    "landing.scenario_plans",
    [
        required("location_id", TEXT),
        optional("heating_at", ArrayType(INT)),
        optional("ventilation_at", ArrayType(INT)),
        optional("price_offset", EUROS),
    ],
    key=["location_id"],
)

DASHBOARD_VIEWS = Table(
    "landing.dashboard_views",
    [
        required("view_id", BIGINT),
        required("opened_at", TIMESTAMP),
        optional("location_ids", ArrayType(TEXT)),
        optional("detail_location_id", TEXT),
        optional("view_date", DATE),
    ],
    key=["view_id"],
)

# Auxiliary tables, created in the warehouse on first write.

LOAD_TOTALS = Table(
    "staging.load_totals",
    [
        required("run_id", TEXT),
        required("locations", BIGINT),
        required("failed_locations", BIGINT),
        required("rows_loaded", BIGINT),
        required("missing_price_rows", BIGINT),
        required("price_points", BIGINT),
    ],
    key=["run_id"],
)

ARCHIVE = Table(
    "archive.weather_hourly_raw", SEQUENCED_STAGING.fields, HOUR_KEY, BY_FORECAST_MONTH
)

# Runs whose hourly rows belong in the archive. Tracks their partitions (``months``, null if unknown) and the
# commits after which their values last changed and after which they were last moved out of staging.
ARCHIVED_RUNS = Table(
    "archive.runs",
    [
        required("run_id", TEXT),
        optional("changed_after", BIGINT),
        optional("moved_after", BIGINT),
        optional("months", ArrayType(TEXT)),
    ],
    key=["run_id"],
)

# Runs built by the streaming load, each with the number of the pass that built it.
BUILT_RUNS = Table(
    "mart.built_runs",
    [required("run_id", TEXT), required("built_in", INT)],
    key=["run_id"],
)

# Location names used in the most recent mart build.
BUILT_LOCATIONS = Table("mart.built_locations", LOCATIONS.fields[:2], LOCATIONS.key)

CURRENT_SERIES = Table(
    "mart.current_hourly_series",
    [
        required("location_id", TEXT),
        required("forecast_time", TIMESTAMP_NTZ),
        required("run_id", TEXT),
        required("temperature_c", CELSIUS),
        required("price_eur_mwh", EUROS),
        required("action_needed", TEXT),
        required("versions", BIGINT),
    ],
    key=["location_id", "forecast_time"],
    partitioning=BY_FORECAST_MONTH,
)

# Report tables: a header and three panels per logged dashboard view, plus quality checks for the displayed run.

PAGE_HEADERS = Table(
    "report.headers",
    [
        required("view_id", BIGINT),
        optional("run_id", TEXT),
        optional("fetched_at", TIMESTAMP),
        optional("message", TEXT),
        optional("view_label", TEXT),
        optional("compared_label", TEXT),
        required("quality_label", TEXT),
    ],
    key=["view_id"],
)

PAGE_CARDS = Table(
    "report.cards",
    [
        required("view_id", BIGINT),
        required("location_id", TEXT),
        required("forecast_date", DATE),
        required("position", INT),
        *(required(name, TEXT) for name in ("title", "value", "note")),
    ],
    key=["view_id", "position"],
)

PAGE_COMPARISON = Table(
    "report.comparison",
    [
        *PAGE_CARDS.fields[:4],
        required("action_hours", INT),
        *(
            required(name, EUROS)
            for name in ("rule_based_cost_eur", "continuous_cost_eur", "savings_eur")
        ),
    ],
    key=["view_id", "position"],
)

PAGE_DETAIL = Table(
    "report.detail",
    [
        required("view_id", BIGINT),
        required("forecast_time", TIMESTAMP_NTZ),
        required("location_id", TEXT),
        *(
            required(name, DecimalType(7, 2))
            for name in (
                "outside_temp_c",
                "inside_temp_c",
                "low_limit_c",
                "high_limit_c",
            )
        ),
    ],
    key=["view_id", "forecast_time"],
)

PAGE_CHECKS = replace(CHECK_RESULTS, name="report.checks")

# Quarantine tables: rejected or flagged rows, stored in full with the reason.

REJECTED_FORECASTS = Table(
    "quarantine.forecast_responses",
    [
        *FORECAST_RESPONSES.fields,
        required("verdict", TEXT),
        optional("missing_keys", TEXT),
    ],
    key=FORECAST_RESPONSES.key,
    partitioning=Partitioning("month", lambda: month_of(to_local_date("received_at"))),
)

REJECTED_PRICES = Table(
    "quarantine.price_responses",
    [*PRICE_RESPONSES.fields, required("verdict", TEXT)],
    key=PRICE_RESPONSES.key,
)

CORRUPT_LINES = Table(
    "quarantine.damaged_lines",
    [required("file", TEXT), required("line", TEXT)],
    key=["file", "line"],
)

REJECTED_CORRECTIONS = Table(
    "quarantine.weather_hourly_incoming",
    [*INCOMING_CORRECTIONS.fields, required("reasons", TEXT)],
    key=INCOMING_CORRECTIONS.key,
    partitioning=Partitioning("month", lambda: month_of(to_local_date("fetched_at"))),
)

UNSCORED_HOURS = Table(
    "quarantine.unscored_hours",
    [*STAGING.fields, required("reasons", TEXT)],
    key=HOUR_KEY,
    partitioning=BY_RUN,
)

FLAGGED_HOURS = Table(
    "quarantine.flagged_hours",
    [*STAGING.fields, required("reasons", TEXT), required("blocks_scoring", BOOLEAN)],
    key=HOUR_KEY,
    partitioning=BY_FORECAST_MONTH,
)
