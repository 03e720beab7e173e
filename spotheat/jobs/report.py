"""Build and publish the report from the stored marts."""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from spotheat import tables
from spotheat.errors import DataWarning, JobError
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.jobs.transform import get_latest_run_ids
from spotheat.operators import marts, reports, scenarios, views
from spotheat.operators.scaling import checkpoint
from spotheat.session import run_concurrently
from spotheat.sources.warehouse import Warehouse


def build_report_panels(
    warehouse: Warehouse,
    location_ids: Collection[str] | None = None,
    date: dt.date | None = None,
    what_if: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Return a DataFrame for each report panel, optionally filtered by location and date.

    All panels use the same hourly rows from the latest run, so they are consistent. If ``what_if`` plans
    are given, the panels show that schedule and the tariff instead. Nothing is stored in either case.
    """
    runs, locations, checks = map(
        warehouse.read, (tables.RUNS, tables.LOCATIONS, tables.CHECK_RESULTS)
    )
    hours = warehouse.read(tables.HOURLY, get_latest_run_ids(runs))
    if hours.isEmpty():
        raise JobError(
            "The latest successful run has no hourly decisions. Run ingest and transform first."
        )
    hours = reports.filter_by_selection(hours, location_ids, date)
    if what_if is not None:
        hours = scenarios.overlay(hours, what_if, rules=rules)
    aggregate_daily = (
        marts.location_days if what_if is None else scenarios.scenario_days
    )
    days = checkpoint(aggregate_daily(hours, locations, rules))
    return {
        "run": reports.build_run_caption(runs, checks),
        "cards": reports.build_kpi_cards(days),
        "action_hours": reports.action_hours_long(days),
        "prices": reports.build_price_comparison(days),
        "costs": reports.cost_breakdown(days),
        "ranking": reports.savings_ranking(days),
        "hours": reports.build_hourly_feed(hours, locations, rules),
        "checks": checks.orderBy("test_name"),
    }


def publish_pages(
    warehouse: Warehouse, logged_views: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the published report with one page per view, all built from the warehouse's current commit.

    Failed checks are reported but do not block publishing. If the latest run has no usable hours, the pages
    contain only headers and a ``DataWarning`` is emitted.
    """
    runs, locations, checks = map(
        warehouse.read, (tables.RUNS, tables.LOCATIONS, tables.CHECK_RESULTS)
    )
    hours = warehouse.read(tables.HOURLY, get_latest_run_ids(runs))
    if hours.isEmpty():
        warnings.warn(
            "The latest successful run has no usable hours.", DataWarning, stacklevel=2
        )
    days = checkpoint(marts.location_days(hours, locations, rules))
    caption = (
        checkpoint(reports.build_run_caption(runs, checks)).select(struct("*")).scalar()
    )
    pages = {
        tables.PAGE_HEADERS: views.build_captions(logged_views, days)
        .withColumn("run", caption)
        .select("*", "run.*"),
        tables.PAGE_CARDS: views.build_headline_cards(logged_views, days),
        tables.PAGE_COMPARISON: views.build_daily_comparison(logged_views, days),
        tables.PAGE_DETAIL: views.build_temperature_detail(logged_views, hours, rules),
        tables.PAGE_CHECKS: checks,
    }
    writes = (partial(warehouse.replace, table, df) for table, df in pages.items())
    warehouse.publish(*run_concurrently(warehouse.spark, *writes))


def read_published_headers(warehouse: Warehouse) -> DataFrame:
    """Return the header of every published page, with a row count for each of its panels."""
    panels = {
        "card_rows": tables.PAGE_CARDS,
        "comparison_rows": tables.PAGE_COMPARISON,
        "detail_rows": tables.PAGE_DETAIL,
    }
    headers = warehouse.read(tables.PAGE_HEADERS)
    for count_col, panel in panels.items():
        row_counts = (
            warehouse.read(panel)
            .groupBy("view_id")
            .agg(count("*").cast("int").alias(count_col))
        )
        headers = headers.join(row_counts, "view_id", "left")
    return headers.fillna(0, list(panels)).select(
        *tables.PAGE_HEADERS.columns[:-1], *panels, "quality_label"
    )
