"""Tests for physical plan properties that query results on small datasets cannot reveal."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from spotheat.operators import ledger, responses
from spotheat.operators.marts import location_days
from spotheat.plans import (
    equipment,
    history,
    marts,
    models,
    prices,
    reports,
    scenarios,
    views,
)
from spotheat.plans.catalog import discover_queries
from spotheat.sources.inputs import Inputs
from spotheat.tables import RUNS, STAGING
from tests.physical import get_physical_plan
from tests.rows import hour, run, publish_tables, values

ANALYTIC_MODULES = {
    module.__name__
    for module in (equipment, history, prices, reports, scenarios, views)
}
ANALYTIC_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ in ANALYTIC_MODULES
]


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_physical_plan(query(spark, str(data_root / "sf0.001")))


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", ANALYTIC_QUERIES)
def test_queries_avoid_cross_joins_unpartitioned_windows_and_python_udfs(
    plan_of, cluster_like, name
):
    plan = plan_of(discover_queries()[name])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_daily_summary_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(marts.latest_daily_summary)
    (read_schema,) = [
        schema
        for schema in re.findall("ReadSchema: (.*)", plan)
        if "temperature_c" in schema
    ]
    assert re.findall(r"(\w+):", read_schema) == [
        "run_id",
        "location_id",
        "forecast_time",
        "temperature_c",
        "price_eur_mwh",
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(price_eur_mwh\)", plan)
    assert extract_shuffle_keys(plan) == [["run_id", "location_id", "forecast_date"]]


@pytest.mark.parametrize(
    "query", [equipment.cheapest_hours_bound, history.day_ahead_plan_review]
)
def test_version_selection_and_daily_aggregation_share_one_shuffle(plan_of, query):
    location_shuffles = [
        keys for keys in extract_shuffle_keys(plan_of(query)) if "location_id" in keys
    ]
    assert location_shuffles == [["location_id", "forecast_date"]]


def test_approx_distinct_counts_do_not_shuffle_by_location(plan_of):
    assert not any(
        "location_id" in keys
        for keys in extract_shuffle_keys(plan_of(models.approx_distinct_coverage))
    )


def test_filtering_on_verdict_does_not_reparse_payload(spark, data_root):
    validated_df = responses.validate_forecasts(
        Inputs(spark, str(data_root / "sf0.001")).forecast_responses
    )
    json_schemas = re.findall(
        r"from_json\(StructField\(hourly,(.*?), payload#",
        get_physical_plan(responses.refused(validated_df)),
    )
    # One from_json call handles all regular payloads. The other three are fallback branches for irregular ones.
    assert sum("VariantType" in schema for schema in json_schemas) == 1
    assert len(json_schemas) == len(set(json_schemas)) == 4


def test_latest_run_filter_skips_files_of_other_runs(warehouse):
    publish_tables(
        warehouse,
        {
            RUNS: [run("old", 0), run("new", 1)],
            STAGING: [hour(run_id="old"), hour(run_id="new")],
        },
    )
    # The older run's file is deliberately corrupted, so opening it would fail the query.
    for file in Path(warehouse.folders(STAGING)["old"][0]).glob("*.parquet"):
        file.write_text("not Parquet")
    assert values(
        ledger.filter_to_latest_run(warehouse.read(STAGING), warehouse.read(RUNS)),
        "temperature_c",
    ) == [10]


def test_hours_are_semi_joined_to_dashboard_views_before_aggregation(
    plan_of, monkeypatch
):
    location_days_spy = Mock(wraps=location_days)
    monkeypatch.setattr("spotheat.operators.views.location_days", location_days_spy)
    plan_of(views.view_as_opened)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        location_days_spy.call_args.args[0]
    )
