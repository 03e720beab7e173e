"""Command-line interface with one subcommand per job, all sharing a warehouse directory."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spotheat import tables
from spotheat.errors import JobError
from spotheat.functions.money import cast_decimals_to_double
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.jobs import checks, corrections, screening, upkeep
from spotheat.jobs.archive import prune_staging
from spotheat.jobs.fetch import fetch_runs, start_run, take_unfinished
from spotheat.jobs.ingest import landed_answers, load_runs, open_runs
from spotheat.jobs.loads import DEFAULT_LEASE, Load, refresh_ledger, run_events
from spotheat.jobs.locations import require_active_locations, sync_locations
from spotheat.jobs.report import build_report_panels
from spotheat.jobs.transform import transform
from spotheat.operators import ledger
from spotheat.operators.locations import fill_defaults
from spotheat.plans.catalog import discover_queries
from spotheat.session import build_session
from spotheat.sources.database import Database
from spotheat.sources.inputs import Inputs
from spotheat.sources.names import register_tables
from spotheat.sources.services import REQUESTS_PER_CHUNK, Services
from spotheat.sources.sites import build_default_location_list, build_demo_plans
from spotheat.sources.warehouse import Warehouse
from spotheat.streaming.alerts import follow_demand
from spotheat.streaming.answers import stream_response_files
from spotheat.streaming.costs import follow_costs
from spotheat.streaming.health import follow_deliveries
from spotheat.streaming.ingest import follow_corrections, follow_responses
from spotheat.streaming.marts import follow_ledger, stream_mart_builds
from spotheat.streaming.runner import read_inbox
from spotheat.streaming.switching import follow_actions


def streaming_jobs(
    rules: Rules = DEFAULT_RULES,
) -> dict[str, tuple[tables.Table, Callable[..., StreamingQuery]]]:
    """Map each streaming job name to its input table and start function."""
    return {
        "marts": (tables.RUNS, partial(follow_ledger, clock=_utc_now, rules=rules)),
        "responses": (
            tables.FORECAST_RESPONSES,
            partial(follow_responses, rules=rules),
        ),
        "corrections": (tables.INCOMING_CORRECTIONS, follow_corrections),
        "costs": (tables.STAGING, partial(follow_costs, rules=rules)),
        "alerts": (tables.STAGING, partial(follow_demand, rules=rules)),
        "actions": (tables.INCOMING_CORRECTIONS, partial(follow_actions, rules=rules)),
        "health": (tables.FORECAST_RESPONSES, follow_deliveries),
    }


class Commands:
    """CLI subcommands, one per public method. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options
        self._rules = options.rules

    def init(self) -> None:
        """Create missing tables and take over history from --inputs or --jdbc-url."""
        options = self._options
        upkeep.create_tables(self._warehouse)
        if options.jdbc_url:
            table_names = dict(pair.split("=", 1) for pair in options.jdbc_table)
            upkeep.import_database(
                self._warehouse, Database(options.jdbc_url, table_names=table_names)
            )
        else:
            available = filter(self._has_input, upkeep.HISTORY_TABLES)
            upkeep.import_tables(
                self._warehouse,
                {table: self._inputs.read_checked(table) for table in available},
            )

    def ingest(self) -> None:
        """Load the open runs that no other load holds into staging, and close them."""
        options = self._options
        warehouse = self._warehouse
        has_input_responses = options.answers or self._has_input(
            tables.FORECAST_RESPONSES
        )
        if not (
            options.services
            or has_input_responses
            or warehouse.has(tables.FORECAST_RESPONSES)
        ):
            raise JobError(
                f"{options.command} needs --services, or --inputs with responses."
            )
        require_active_locations(sync_locations(warehouse, self._location_list))
        input_forecasts = self._take_handed_over()
        with Load(warehouse, options.resume, options.lease) as load:
            if options.resume:
                load.resume()
            if options.services:
                services = Services(
                    *options.services, requests_per_portion=options.portion
                )
                if not options.resume:
                    start_run(load, services, options.forecast_days, now=options.as_of)
                    take_unfinished(
                        load, services, options.runs, options.as_of, self._rules
                    )
                fetch_runs(load, services, rules=self._rules)
            if not options.resume:
                load.claim(options.runs)
            forecasts, prices = landed_answers(load)
            load_runs(
                load,
                reduce(DataFrame.union, input_forecasts, forecasts),
                prices,
                self._rules,
            )

    def loads(self) -> None:
        """Show the open runs and the loads that hold them, or the --events of some runs, or all past --holds."""
        columns = ["run_id", "status", "owner", "held_until"]
        if self._options.events:
            events = run_events(self._warehouse).filter(
                col("run_id").isin(self._options.events)
            )
            self._show(
                events.orderBy("entry", "revision").select(
                    "recorded_at", *columns, "message"
                )
            )
        elif self._options.holds:
            self._show(
                ledger.holds(run_events(self._warehouse)).orderBy("taken_at", "run_id")
            )
        else:
            self._show(
                ledger.get_open_runs(refresh_ledger(self._warehouse))
                .orderBy("fetched_at")
                .select(columns)
            )

    def transform(self) -> None:
        """Bring the three marts up to date with staging and the locations."""
        transform(
            self._warehouse, self._location_list, not self._options.full, self._rules
        )

    def test(self) -> None:
        """Store the data checks' results, then fail if any check failed."""
        self._gate(checks.run_checks(self._warehouse, self._options.as_of, self._rules))

    def check(self) -> None:
        """Show the newest runs, all active locations and the stored check results, or write them to --output."""
        report = checks.status(self._warehouse)
        details = {
            "runs": ["fetched_at", "note"],
            "locations": ["note", "latitude", "longitude"],
            "checks": ["amount"],
        }
        for section, columns in details.items():
            section_df = report.filter(report.section == section).orderBy("position")
            self._deliver(
                section, section_df.select("position", "item", "label", *columns)
            )

    def reset(self) -> None:
        """Empty every table but the location dimension."""
        upkeep.reset(self._warehouse, self._location_list)

    def run_all(self) -> None:
        """Ingest, transform and test."""
        self.ingest()
        transform(self._warehouse, None, not self._options.full, self._rules)
        self.test()

    def report(self) -> None:
        """Show the latest run's report panels, or write them to --output."""
        options, plans = self._options, None
        if options.what_if:
            has_plans = self._has_input(tables.SCENARIO_PLANS)
            plans = (
                self._inputs.scenario_plans
                if has_plans
                else build_demo_plans(self._spark)
            )
        panels = build_report_panels(
            self._warehouse, options.locations, options.date, plans, self._rules
        )
        for name, panel in panels.items():
            self._deliver(name, cast_decimals_to_double(panel))

    def correct(self) -> None:
        """Merge the re-fetched hours in --inputs into staging, the archive and the marts."""
        changes = corrections.correct(
            self._warehouse, self._inputs.corrections, self._rules
        )
        self._show(changes.groupBy("outcome").count())

    def prune(self) -> None:
        """Move superseded runs from staging to the archive."""
        self._show(prune_staging(self._warehouse).groupBy("decision").count())

    def unused(self) -> None:
        """List the folders that no retained commit needs. They may be removed while no job is running."""
        for folder in self._warehouse.unused_folders(retain=self._options.retain):
            print(folder)

    def follow(self) -> None:
        """Run a streaming job on the files that arrive in --inbox. Without one, marts follow the loads."""
        if not self._options.inbox:
            if self._options.stream != "marts":
                raise JobError(f"follow {self._options.stream} needs --inbox.")
            return stream_mart_builds(
                self._warehouse, self._options.every, _utc_now, self._rules
            ).awaitTermination()
        if self._options.stream == "answers":
            if self._has_input(tables.RUNS):
                open_runs(self._warehouse, self._inputs.runs)
            return stream_response_files(
                self._warehouse, self._options.inbox, self._options.every
            ).awaitTermination()
        if self._options.stream == "responses" and self._options.inputs:
            open_runs(self._warehouse, self._inputs.runs, self._inputs.price_responses)
        table, start_query = streaming_jobs(self._rules)[self._options.stream]
        stream_df = read_inbox(self._spark, self._options.inbox, table)
        start_query(self._warehouse, stream_df, self._options.every).awaitTermination()

    def name(self) -> None:
        """Enter the tables and latest-run views in Spark's catalog, where every later job keeps them current."""
        print(
            *register_tables(
                self._warehouse, self._options.prefix, self._options.replace
            ),
            sep="\n",
        )

    def sql(self) -> None:
        """Name the tables, then run a SQL query on them and show it or write it to --output."""
        register_tables(self._warehouse, self._options.prefix)
        self._deliver("result", self._spark.sql(self._options.statement))

    def query(self) -> None:
        """Run a ready-made query on --inputs, and show it or write it to --output."""
        name = self._options.name
        self._deliver(name, discover_queries()[name](self._spark, self._inputs.folder))

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self._spark, self._options.warehouse, buckets=self._options.buckets
        )

    @property
    def _inputs(self) -> Inputs:
        if not self._options.inputs:
            raise JobError(f"{self._options.command} needs --inputs.")
        return Inputs(self._spark, self._options.inputs)

    @cached_property
    def _location_list(self) -> DataFrame:
        """The location master list from --inputs, falling back to the current dimension, then the default towns."""
        if self._has_input(tables.LOCATION_LIST):
            return self._inputs.read_checked(tables.LOCATION_LIST)
        locations = self._warehouse.read(tables.LOCATIONS)
        return (
            build_default_location_list(self._spark)
            if locations.isEmpty()
            else fill_defaults(locations)
        )

    def _has_input(self, table: tables.Table) -> bool:
        return bool(self._options.inputs) and self._inputs.has(table)

    def _take_handed_over(self) -> list[DataFrame]:
        """Register runs and land price responses from --inputs and --answers, then return the forecast responses."""
        response_batches = []
        if self._has_input(tables.FORECAST_RESPONSES):
            response_batches.append(
                (self._inputs.forecast_responses, self._inputs.price_responses)
            )
        if self._options.answers:
            response_batches.append(
                screening.screen_answer_files(self._warehouse, self._options.answers)
            )
        for _, prices in response_batches:
            runs = (
                self._inputs.runs
                if self._has_input(tables.RUNS)
                else self._warehouse.read(tables.RUNS)
            )
            open_runs(self._warehouse, runs, prices)
        return [forecasts for forecasts, _ in response_batches]

    def _gate(self, report: checks.CheckReport) -> None:
        self._show(report.results)
        report.require_passed()

    def _deliver(self, name: str, rows: DataFrame) -> None:
        if self._options.output:
            rows.write.parquet(f"{self._options.output}/{name}")
        else:
            print(name)
            self._show(rows)

    def _show(self, rows: DataFrame) -> None:
        """Print up to --rows rows as a table, or all rows tab-separated if unset. Values are never truncated."""
        if self._options.rows is not None:
            rows.show(self._options.rows, truncate=False)
            return
        print(*rows.columns, sep="\t")
        for row in (
            rows.select([col(name).cast("string") for name in rows.columns])
            .fillna("")
            .toLocalIterator()
        ):
            print(*row, sep="\t")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a subcommand and return its exit code: 0 on success, or 1 after printing a ``JobError`` to stderr."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(Commands(spark or build_session(options.master), options))
    except JobError as error:
        print(f"spotheat: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spotheat", description="Greenhouse energy costs at spot prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for method_name, method in vars(Commands).items():
        if method_name.startswith("_"):
            continue
        name = method_name.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method, rules=DEFAULT_RULES)
        _add_options(subparser, name)
    return parser


def _add_options(subparser: argparse.ArgumentParser, name: str) -> None:
    add = subparser.add_argument
    add("--inputs", metavar="FOLDER", help="a folder of <table>.parquet inputs")
    add("--master", help="the Spark master, if not set by spark-submit")
    row_limit = 50 if name in ("query", "report", "sql") else None
    add(
        "--rows",
        type=int,
        default=row_limit,
        help=f"how many rows to print (default: {row_limit or 'all'})",
    )
    if name == "query":
        add(
            "name",
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="one of: %(choices)s",
        )
    else:
        add(
            "--warehouse",
            metavar="FOLDER",
            required=True,
            help="the warehouse, on shared storage",
        )
        add(
            "--rules",
            type=_rules,
            metavar="JSON",
            help='other assumptions, such as {"equipment_kw": 12}',
        )
        add(
            "--buckets",
            type=int,
            help="for a new warehouse, into how many parts locations are divided",
        )
    if name == "unused":
        add(
            "--retain",
            type=int,
            default=1,
            help="how many of the last commits stay readable (default: %(default)s)",
        )
    if name in ("query", "report", "check", "sql"):
        add(
            "--output",
            metavar="FOLDER",
            help="write each whole result to a new Parquet folder in here",
        )
    if name == "report":
        add(
            "--locations",
            nargs="+",
            metavar="ID",
            help="the locations to compare (default: all)",
        )
        add(
            "--date", type=dt.date.fromisoformat, help="the date to show (default: all)"
        )
        add(
            "--what-if",
            action="store_true",
            help="overlay the scenario plans and the tariff",
        )
    if name == "loads":
        add(
            "--events",
            nargs="+",
            metavar="RUN_ID",
            help="the runs whose history to show",
        )
        add(
            "--holds",
            action="store_true",
            help="show each time that a load held a run, and how that ended",
        )
    if name in ("name", "sql"):
        add(
            "--prefix",
            default="",
            help="put before the namespaces staging, mart and quality",
        )
    if name == "name":
        add(
            "--replace",
            action="store_true",
            help="take the names from another warehouse that has them",
        )
    if name == "sql":
        add(
            "statement",
            help="such as 'SELECT * FROM mart.latest_daily_weather_summary'",
        )
    if name == "init":
        add("--jdbc-url", help="a database that holds the tables to take over")
        add(
            "--jdbc-table",
            action="append",
            default=[],
            metavar="TABLE=NAME",
            help="a table's name there",
        )
    if name == "follow":
        add("stream", choices=[*streaming_jobs(), "answers"], help="the job to run")
        add("--inbox", metavar="FOLDER", help="the folder in which its rows arrive")
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running at this interval, such as '1 hour'",
        )
    if name in ("ingest", "run-all"):
        add(
            "--services",
            nargs=2,
            metavar=("FORECAST_URL", "PRICE_URL"),
            help="open and fetch a new run",
        )
        add(
            "--forecast-days",
            type=int,
            default=2,
            help="the new run's horizon (default: %(default)s)",
        )
        add(
            "--portion",
            type=int,
            default=REQUESTS_PER_CHUNK,
            help="land after so many requests",
        )
        add(
            "--answers",
            metavar="FOLDER",
            help="raw answers, one per file, in its folders forecasts and prices",
        )
        add(
            "--runs",
            nargs="*",
            metavar="RUN_ID",
            help="take only these of the waiting runs (default: all)",
        )
        add(
            "--lease",
            type=_parse_minutes,
            default=DEFAULT_LEASE,
            metavar="MINUTES",
            help="how long runs stay held",
        )
        add(
            "--resume",
            metavar="LOAD",
            help="finish the runs of a stopped load, and open or take no other",
        )
    if name in ("transform", "run-all"):
        add(
            "--full",
            action="store_true",
            help="rebuild all runs, not just those that are out of date",
        )
        add(
            "--incremental",
            dest="full",
            action="store_false",
            default=False,
            help="the opposite, and the default",
        )
    if name in ("ingest", "run-all", "test"):
        add(
            "--as-of",
            type=_parse_timestamp,
            default=dt.datetime.now(dt.UTC),
            help="an ISO time to use as now",
        )


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def _parse_minutes(text: str) -> dt.timedelta:
    return dt.timedelta(minutes=float(text))


def _rules(text: str) -> Rules:
    try:
        return Rules(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
