"""End-to-end CLI tests using synthetic responses and mock services."""

from __future__ import annotations

import re
from functools import partial

import pytest

from spotheat import cli, tables
from spotheat.jobs.loads import Load
from spotheat.sources.services import Services
from tests.rows import (
    forecast,
    make_forecast_payload,
    hour,
    location,
    prices,
    reopen_warehouse,
    run,
    publish_tables,
    values,
    write_inputs,
    write_text_files,
)
from tests.stand_in import FORECAST_URL, PRICE_URL, make_mock_transport

AS_OF_BEFORE_FORECAST = "--as-of", "2026-01-15T01:00"


@pytest.fixture
def inputs(tmp_path):
    rows_by_table = {
        tables.RUNS: [run("old", -24), run("r1", 0, "running")],
        tables.STAGING: [hour(2, run_id="old")],
        tables.LOCATION_LIST: [location()],
        tables.FORECAST_RESPONSES: [
            forecast(1, make_forecast_payload([2, 3], [1, 15]))
        ],
        tables.PRICE_RESPONSES: [prices({0: 100, 1: 40})],
        tables.INCOMING_CORRECTIONS: [hour(3, 15, 400, load_seq=1)],
    }
    return "--inputs", str(write_inputs(tmp_path / "inputs", rows_by_table))


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: cli.main([*args, "--warehouse", warehouse.folder.root], spark)


@pytest.fixture
def savings(warehouse):
    return lambda: values(
        reopen_warehouse(warehouse).read(tables.DAILY),
        "run_id",
        "estimated_savings_eur",
    )


def test_each_stage_runs_separately_on_upstream_output(
    command, inputs, savings, capsys
):
    assert [command(name, *inputs) for name in ("init", "ingest")] == [0, 0]
    assert command("test", *AS_OF_BEFORE_FORECAST) == 1
    assert "mart_daily_summary_has_rows" in capsys.readouterr().err
    assert command("check") == 0
    assert "failed" in capsys.readouterr().out

    assert command("transform") == 0
    assert command("test", *AS_OF_BEFORE_FORECAST) == 0
    assert savings() == [("old", 0.25), ("r1", 0.2)]
    assert command("correct", *inputs) == 0
    assert savings() == [("old", 0.25), ("r1", 2)]
    assert command("transform", "--rules", '{"equipment_kw": 10}') == 0
    assert savings() == [("old", 0.5), ("r1", 4)]
    assert [command("prune"), command("reset")] == [0, 0]
    assert savings() == []


def test_failed_stage_stops_pipeline_and_rerun_is_idempotent(
    warehouse, command, inputs, savings, stop_before_publishing
):
    stop_before_publishing(tables.DAILY)
    with pytest.raises(InterruptedError):
        command("run-all", *inputs)
    assert not reopen_warehouse(warehouse).has(tables.CHECK_RESULTS)

    assert command("run-all", *inputs, "--as-of", "2027-01-01") == 1
    assert reopen_warehouse(warehouse).read(tables.CHECK_RESULTS).count() == 14
    assert savings() == [("r1", 0.2)]


def test_new_warehouse_fetches_and_reports_default_locations(
    spark, monkeypatch, command, savings, tmp_path
):
    assert command("report") == 1
    monkeypatch.setattr(
        cli, "Services", partial(Services, transport=make_mock_transport())
    )
    assert (
        command(
            "run-all", "--services", FORECAST_URL, PRICE_URL, *AS_OF_BEFORE_FORECAST
        )
        == 0
    )
    assert [amount for _, amount in savings()] == [0.2] * 5

    for name, options, expected in (
        ("real", [], (1, 0.5)),
        ("what-if", ["--what-if"], (2, 0.37)),
    ):
        assert (
            command(
                "report",
                "--locations",
                "tartu",
                "--output",
                str(tmp_path / name),
                *options,
            )
            == 0
        )
        cards_df = spark.read.parquet(f"{tmp_path}/{name}/cards")
        assert values(cards_df, "heating_hours", "rule_based_cost_eur") == [expected]


def test_missing_option_prints_error_message(command, capsys):
    assert command("ingest") == 1
    assert (
        capsys.readouterr().err
        == "spotheat: ingest needs --services, or --inputs with responses.\n"
    )


def test_check_outputs_all_locations_without_truncation(
    spark, warehouse, command, tmp_path, capsys
):
    names = [f"{n} {'long ' * 30}name" for n in range(70)]
    publish_tables(
        warehouse,
        {
            tables.LOCATIONS: [
                location(str(n), location_name=name) for n, name in enumerate(names)
            ]
        },
    )
    assert [command("check"), command("check", "--output", str(tmp_path / "out"))] == [
        0,
        0,
    ]
    stdout = capsys.readouterr().out
    assert all(f"\t{name}\t" in stdout for name in names)
    assert values(spark.read.parquet(f"{tmp_path}/out/locations"), "label") == sorted(
        names
    )


def test_report_shows_run_summary_and_failed_check(command, inputs, capsys):
    assert command("run-all", *inputs, "--as-of", "2027-01-01") == 1
    capsys.readouterr()
    assert command("report") == 0
    stdout = capsys.readouterr().out
    assert "Loaded 1 locations" in stdout and "(1 probleemset testi)" in stdout
    assert re.search(r"forecast_time_not_stale *\|failed", stdout)


def test_unused_directories_are_listed_but_not_deleted(warehouse, command, capsys):
    publish_tables(warehouse, {tables.STAGING: [hour()]})
    (superseded_dir,) = warehouse.folders(tables.STAGING)["r1"]
    publish_tables(warehouse, {tables.STAGING: [hour()]})
    assert [command("unused", "--retain", "2"), command("unused")] == [0, 0]
    assert capsys.readouterr().out == f"{superseded_dir}\n"
    assert warehouse.stored_size(tables.STAGING)[0] == 2


def test_interrupted_load_can_be_listed_resumed_followed_and_queried(
    spark, warehouse, command, savings, monkeypatch, capsys
):
    runs = [run("r1", 0, "running"), run("other", 1, "running")]
    publish_tables(warehouse, {tables.RUNS: runs, tables.LOCATIONS: [location()]})
    Load(warehouse, "killed").claim(["r1"])
    assert command("loads") == 0
    assert "r1\trunning\tkilled\t" in capsys.readouterr().out

    monkeypatch.setattr(
        cli, "Services", partial(Services, transport=make_mock_transport())
    )
    assert (
        command("ingest", "--resume", "killed", "--services", FORECAST_URL, PRICE_URL)
        == 0
    )
    assert values(reopen_warehouse(warehouse).read(tables.RUNS), "status") == [
        "running",
        "success",
    ]
    assert [command("follow", "costs"), command("follow", "marts")] == [1, 0]
    assert savings() == [("r1", 0.2)]

    query = "SELECT concat('saves ', estimated_savings_eur) FROM cli_mart.latest_daily_weather_summary"
    assert [
        command("sql", query, "--prefix", "cli_"),
        command("loads", "--events", "r1"),
    ] == [0, 0]
    stdout = capsys.readouterr().out
    assert "saves 0.20" in stdout and "r1\tsuccess\tkilled\t" in stdout


def test_raw_response_files_are_ingested_for_selected_runs(
    warehouse, command, tmp_path
):
    runs = [run("r1", 0, "running"), run("other", 1, "running")]
    publish_tables(warehouse, {tables.RUNS: runs, tables.LOCATIONS: [location()]})
    response_files = {
        "forecasts/run_id=r1/location_id=a.json": make_forecast_payload([2], [1]),
        "prices/run_id=r1.json": "{}",
    }
    assert (
        command(
            "ingest",
            "--answers",
            write_text_files(tmp_path / "answers", response_files),
            "--runs",
            "r1",
        )
        == 0
    )
    assert values(reopen_warehouse(warehouse).read(tables.RUNS), "status") == [
        "running",
        "success",
    ]
