"""A small synthetic dataset covering the edge cases that the input contracts allow.

Includes both DST transitions, runs with identical start times, boundary values, IDs that are unsafe in
partition paths, unknown runs and locations, duplicates, and deliberately corrupted payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from spotheat import tables
from tests.rows import forecast, hour, location, run

RUN_IDS = [
    "2026",
    "it's",
    "a/b=c",
    "50% [x]",
    "",
    "007",
    "Z",
    "z",
    "open 1",
    "open 2",
    "open 3",
    "unlisted",
]
STATUSES = ["success"] * 4 + ["error"] + ["success"] * 3 + ["running"] * 3
START_DAYS = [
    "2025-10-25",
    "2025-10-26",
    "2026-03-27",
    "2026-03-28",
    "2026-03-28",
    "2026-03-28",
]
LOCATION_IDS = ["a", "A", "b", "c", "d", "e", "Õ", " ", "gone", "new", "nowhere"]
TEMPERATURES = [
    6.99,
    7,
    23,
    23.01,
    -3.5,
    0,
    1.01,
    2,
    5,
    15,
    15.55,
    30,
    -50,
    50,
    50.01,
    -99.9,
    999,
    None,
]
PRICES = [0, -0.01, -20, 1, 10.2, 33.33, 99.99, 100, 100.9, 3420.89, None, None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "<html></html>",
    '{"hourly": {"time": [',
    '{"hourly": {"time": [], "temperature_2m": []}} and more',
    "null",
    '{"hourly": []}',
    '{"hourly": {"Time": []}}',
    '{"hourly": {"time": null, "temperature_2m": []}}',
    '{"hourly": {"time": [], "temperature_2m": [1]}}',
    '{"hourly": {"time": ["2026-02-30T00:00"], "temperature_2m": [1]}}',
    '{"hourly": {"time": ["2026-03-29T00:00"], "temperature_2m": ["warm"]}}',
]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    rng = random.Random(seed)
    days = START_DAYS + ["2026-03-29"] * (len(RUN_IDS) - len(START_DAYS))
    start_times = {
        run_id: dt.datetime.fromisoformat(day) for run_id, day in zip(RUN_IDS, days)
    }
    staging_rows = [
        row
        for run_id, start in start_times.items()
        for row in _generate_staging_rows(rng, run_id, start)
    ]
    return {
        tables.RUNS: [
            run(
                run_id,
                status=status,
                fetched_at=start.replace(hour=rng.choice([0, 22]), tzinfo=dt.UTC),
            )
            for (run_id, start), status in zip(start_times.items(), STATUSES)
        ],
        tables.STAGING: staging_rows,
        tables.LOCATIONS: [
            _generate_location(rng, key, [None]) for key in LOCATION_IDS[:-2]
        ],
        tables.LOCATION_LIST: [
            _generate_location(rng, key, []) for key in [*LOCATION_IDS[:-3], "new"]
        ],
        tables.INCOMING_CORRECTIONS: _add_skewed_duplicates(
            rng, _generate_corrections(rng, staging_rows)
        ),
        tables.FORECAST_RESPONSES: _add_skewed_duplicates(
            rng, _generate_forecast_responses(rng, start_times)
        ),
        tables.PRICE_RESPONSES: [
            _generate_price_response(rng, run_id, start)
            for run_id, start in start_times.items()
        ],
        tables.SCENARIO_PLANS: [_plan(rng, key) for key in LOCATION_IDS[2:]],
        tables.DASHBOARD_VIEWS: [
            _generate_dashboard_view(rng, view_id, list(start_times.values()))
            for view_id in range(60)
        ],
    }


def _generate_location(
    rng: random.Random, location_id: str, null_choices: list
) -> dict:
    return location(
        location_id,
        location_name=rng.choice(["Same", "same", "Õu", "Zed"]),
        country=rng.choice(["EE", ""]),
        county=rng.choice(["North", "North", "north", " ", "", *null_choices]),
        latitude=rng.choice([58, 58.001, 58.0021, 57, 56.9999]),
        longitude=rng.choice([25, 25.002, 25.0041, -25]),
        display_order=rng.choice([1, 1, 2, *null_choices]),
        is_active=rng.choice([True, True, True, True, False, *null_choices]),
    )


def _generate_staging_rows(
    rng: random.Random, run_id: str, start: dt.datetime
) -> list[dict]:
    horizon = 24 * 8 if run_id == RUN_IDS[0] else 60
    rows = []
    for location_id in rng.sample(LOCATION_IDS, 8):
        location_attrs = {
            "location_name": rng.choice(["Old", "Old", "old "]),
            "latitude": rng.choice([58, 61]),
        }
        for offset in rng.sample(range(horizon), horizon - 5):
            is_edge_case = run_id != RUN_IDS[0] or rng.random() < 0.2
            temperature = (
                rng.choice(TEMPERATURES)
                if is_edge_case
                else rng.randrange(-500, 2500) / 100
            )
            price = (
                rng.choice(PRICES)
                if is_edge_case
                else rng.randrange(-1000, 20000) / 100
            )
            time = start + dt.timedelta(hours=offset)
            rows.append(
                hour(
                    time,
                    temperature,
                    price,
                    run_id=run_id,
                    location_id=location_id,
                    **location_attrs,
                )
            )
    return rows


def _generate_corrections(rng: random.Random, staging_rows: list[dict]) -> list[dict]:
    rows = []
    for load_seq, original in enumerate(
        rng.choices(rng.sample(staging_rows, 60), k=300)
    ):
        overrides = {
            "load_seq": load_seq,
            "location_name": f"Sent as {load_seq}",
            "forecast_time": original["forecast_time"]
            + dt.timedelta(days=rng.choice([0, 0, 9])),
            "temperature_c": rng.choice(TEMPERATURES),
            "price_eur_mwh": rng.choice(PRICES),
            "fetched_at": original["fetched_at"]
            + dt.timedelta(hours=rng.randrange(-2, 3)),
        }
        if rng.random() < 0.15:
            overrides[rng.choice(tables.STAGING.required_columns)] = None
        rows.append(original | overrides)
    return rows


def _generate_forecast_responses(
    rng: random.Random, start_times: dict[str, dt.datetime]
) -> list[dict]:
    requests = [
        (run_id, key)
        for run_id in RUN_IDS[-5:]
        for key in LOCATION_IDS
        for _ in range(3)
    ]
    rng.shuffle(requests)
    rows = []
    for response_id, (run_id, location_id) in enumerate(requests):
        times = [
            start_times[run_id] + dt.timedelta(hours=offset)
            for offset in rng.choices(range(8), k=9)
        ]
        times = times[: rng.choice([0, 9, 9, 9])]
        hourly = {
            "temperature_2m": [
                rng.choice([*TEMPERATURES, 6.995, -0.005, "23.004"]) for _ in times
            ],
            "time": [
                time.isoformat(timespec=rng.choice(["minutes", "seconds"]))
                for time in times
            ],
        }
        row = forecast(
            response_id,
            json.dumps({"hourly": hourly}, indent=rng.choice([None, 1])),
            run_id=run_id,
            location_id=location_id,
            attempt=rng.randrange(1, 4),
            received_at=start_times[run_id].replace(tzinfo=dt.UTC)
            + dt.timedelta(minutes=rng.randrange(-20, 20)),
        )
        if run_id != "open 3" and rng.random() < 0.5:
            row |= {
                "payload": rng.choice(MALFORMED_PAYLOADS),
                "http_status": rng.choice([200, 399, 400, None]),
            }
        rows.append(row)
    return rows


def _generate_price_response(
    rng: random.Random, run_id: str, start: dt.datetime
) -> dict:
    start_utc = start.replace(tzinfo=dt.UTC)
    timestamps = rng.choices(
        range(
            int(start_utc.timestamp()) - 7200, int(start_utc.timestamp()) + 100_800, 900
        ),
        k=300,
    )
    series = [
        {
            "timestamp": rng.choice(
                [timestamp, timestamp, str(timestamp), timestamp + 0.9, None]
            ),
            "price": price,
        }
        for timestamp, price in zip(
            timestamps,
            rng.choices([*PRICES, 1.005, "-2.675", "free"], k=len(timestamps)),
        )
    ]
    payload = json.dumps({"data": {"fi": series[:5], "ee": series}})
    is_truncated = run_id in ("007", "open 1")
    return {
        "run_id": run_id,
        "received_at": start_utc,
        "http_status": 200,
        "payload": payload[: -1 if is_truncated else None],
    }


def _plan(rng: random.Random, location_id: str) -> dict:
    schedules = [None, [], [0, 1, 2, 2, None, 24], list(range(13)), [2, 12, 13, 23]]
    return {
        "location_id": location_id,
        "heating_at": rng.choice(schedules),
        "ventilation_at": rng.choice(schedules),
        "price_offset": rng.choice([None, 0, -60.25, 0.01]),
    }


def _generate_dashboard_view(
    rng: random.Random, view_id: int, start_times: list[dt.datetime]
) -> dict:
    location_choices = [*LOCATION_IDS, None]
    opened_at = rng.choice(start_times) + dt.timedelta(
        hours=rng.choice([-1, 0, 21, 22, 23, 500])
    )
    return {
        "view_id": view_id,
        "opened_at": opened_at.replace(tzinfo=dt.UTC),
        "location_ids": rng.choice(
            [None, *(rng.choices(location_choices, k=size) for size in (0, 1, 3, 20))]
        ),
        "detail_location_id": rng.choice(location_choices),
        "view_date": rng.choice(
            [None, opened_at.date(), opened_at.date() + dt.timedelta(days=1)]
        ),
    }


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and add skew by repeating one row until it is about a third of the table."""
    skewed_rows = rows + rng.sample(rows, 20) + [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(skewed_rows)
    return skewed_rows
