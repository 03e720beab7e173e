"""Tests for validating and parsing API responses. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spotheat import Rules
from spotheat.functions.parsing import is_json
from spotheat.operators import responses
from spotheat.tables import FORECAST_RESPONSES, PRICE_RESPONSES
from tests.rows import (
    at_hour,
    forecast,
    make_forecast_payload,
    create_df,
    prices,
    values,
)

VALID_PAYLOAD = make_forecast_payload([0], [1])


def make_payload_with_temperatures(*json_literals: str) -> str:
    return make_forecast_payload(list(range(len(json_literals))), ["?"]).replace(
        '"?"', ", ".join(json_literals)
    )


PAYLOADS_BY_VERDICT = {
    "not_json": [
        None,
        "",
        " ",
        "<html>",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + ',"complete":true}',
        VALID_PAYLOAD.replace('"', "'"),
        make_payload_with_temperatures("NaN"),
        make_payload_with_temperatures("01"),
        '{"note": "raw\nline break"}',
    ],
    "no_hourly": [
        "null",
        "12",
        '"text"',
        "{}",
        f"[{VALID_PAYLOAD}]",
        '{"hourly": null}',
        '{"hourly": []}',
        VALID_PAYLOAD.upper(),
    ],
    "missing_keys": [
        '{"hourly": {}}',
        '{"hourly": {"time": null}}',
        '{"hourly": {"temperature_2m": []}}',
    ],
    "not_arrays": [
        make_forecast_payload([], None),
        '{"hourly": {"time": "[]", "temperature_2m": []}}',
    ],
    "length_mismatch": [
        make_forecast_payload([0, 1], [1]),
        make_forecast_payload(["soon"], []),
    ],
    "bad_time": [
        make_forecast_payload([time], ["also bad"])
        for time in (
            None,
            "2026-02-29T00:00",
            "2026-01-15T24:00",
            "2026-01-15T00:00:60",
            "2026-01-15 00:00",
            "2026-01-15T00:00Z",
            "2026-01-15T00:00\n",
            "2026-1-15T00:00",
            "2026-01-15",
        )
    ],
    "bad_temperature": [
        make_payload_with_temperatures(text)
        for text in (
            '"n/a"',
            '""',
            '"NaN"',
            '"1,5"',
            "true",
            "[1]",
            "{}",
            "9999.995",
            "-9999.995",
            "1e400",
        )
    ],
    "ok": [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\n",
        make_forecast_payload([], []),
        make_forecast_payload(["2026-03-29T03:00:00"], [None]),
        make_payload_with_temperatures("9999.994", '"-2.3"', "1e1"),
        '{"other": {"twice": 1, "twice": 2}, "hourly": {"temperature_2m": [], "wind": 0, "time": []}}',
    ],
}


def validate_payloads(payloads):
    return responses.validate_forecasts(
        create_df(FORECAST_RESPONSES, [forecast(*pair) for pair in enumerate(payloads)])
    )


def test_verdict_reports_first_validation_error(spark):
    cases = [
        (payload, verdict)
        for verdict, payloads in PAYLOADS_BY_VERDICT.items()
        for payload in payloads
    ]
    verdicts = values(
        validate_payloads(payload for payload, _ in cases), "response_id", "verdict"
    )
    assert [
        (cases[response_id][0], verdict) for response_id, verdict in verdicts
    ] == cases


def test_missing_keys_are_listed(spark):
    actual = values(
        validate_payloads([*PAYLOADS_BY_VERDICT["missing_keys"], "{}"]),
        "response_id",
        "missing_keys",
    )
    assert actual == [
        (0, "time, temperature_2m"),
        (1, "temperature_2m"),
        (2, "time"),
        (3, None),
    ]


def test_temperatures_are_parsed_without_floating_point_error(spark):
    payload = make_payload_with_temperatures(
        "6.995", '"-6.995"', "6.99499999999999999999", "1.005", "7", "null", "25e-1"
    )
    entries = values(
        responses.explode_forecast_entries(validate_payloads([payload])),
        "position",
        "temperature_c",
    )
    assert entries == list(enumerate([7, -7, 6.99, 1.01, 7, None, 2.5]))


JSON_FRAGMENTS = st.sampled_from(
    ['{"a":', "[", "]", "}", ",", "1", '"b"', '"c":', "null", " ", "{}", "'", "\\", '"']
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(JSON_FRAGMENTS, max_size=5).map("".join), min_size=150, max_size=300
    )
)
def test_is_json_matches_stdlib_parser(spark, texts):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    responses_df = create_df(FORECAST_RESPONSES, [forecast(0, text) for text in texts])
    assert values(responses_df.select("payload", is_json(col("payload")))) == sorted(
        (t, is_valid_json(t)) for t in texts
    )


def test_resolve_attempts_accepts_earliest_readable_attempt(spark):
    rows = [
        forecast(9, VALID_PAYLOAD, http_status=503),
        forecast(8, "[]", attempt=2),
        forecast(8, "[]", attempt=2),
        forecast(1, VALID_PAYLOAD, attempt=3),
        forecast(2, None, location_id="b", attempt=2, http_status=None),
        forecast(3, "{", location_id="c", attempt=3),
    ]
    resolved_df = responses.resolve_attempts(create_df(FORECAST_RESPONSES, rows))
    assert values(
        resolved_df,
        "location_id",
        "responses",
        "unreadable",
        "accepted_response_id",
        "outcome",
    ) == [
        ("a", 3, 1, 8, "fetched"),
        ("b", 1, 1, None, "retry"),
        ("c", 1, 1, None, "gave_up"),
    ]


def test_price_points_keep_last_numeric_price_per_timestamp(spark):
    points = [
        (0, 10),
        (0.9, "28.505"),
        (0, None),
        (0, "free"),
        ("900", -1.005),
        (3600, 0),
        (None, 5),
        (1e30, 5),
    ]
    series = [{"timestamp": time, "price": price} for time, price in points] + [
        {"price": 5},
        7,
        None,
    ]
    payload = json.dumps(
        {"data": {"ee": series, "fi": [{"timestamp": 0, "price": 77}]}}
    )
    responses_df = create_df(PRICE_RESPONSES, [prices({}, payload=payload)])
    assert values(responses.price_points(responses_df)) == [
        ("r1", 0, 28.51),
        ("r1", 900, -1.01),
        ("r1", 3600, 0),
    ]
    assert values(responses.price_points(responses_df, Rules(price_area="fi"))) == [
        ("r1", 0, 77)
    ]


def test_duplicate_json_key_does_not_drop_price_points(spark):
    points = '{"timestamp":0,"price":1},{"timestamp":60,"x":1,"x":2,"price":6.995},7,{"timestamp":"120","price":3}'
    responses_df = create_df(
        PRICE_RESPONSES, [prices({}, payload='{"data":{"ee":[%s]}}' % points)]
    )
    assert values(responses.price_points(responses_df)) == [
        ("r1", 0, 1),
        ("r1", 60, 7),
        ("r1", 120, 3),
    ]
    assert values(responses.validate_prices(responses_df), "verdict") == ["ok"]


def test_entry_with_duplicate_json_key_is_reported_as_invalid_not_missing(spark):
    duplicate_key_json = '[{"a":1,"a":2}]'
    hourly_objects = [
        '{"time":%s,"temperature_2m":[1]}' % duplicate_key_json,
        '{"temperature_2m":%s,"time":["2026-01-15T00:00"]}' % duplicate_key_json,
        '{"time":{"a":1,"a":2},"temperature_2m":[]}',
        '{"time":%s}' % duplicate_key_json,
    ]
    responses_df = create_df(
        FORECAST_RESPONSES,
        [forecast(n, '{"hourly":%s}' % text) for n, text in enumerate(hourly_objects)],
    )
    assert values(
        responses.validate_forecasts(responses_df),
        "response_id",
        "verdict",
        "missing_keys",
    ) == [
        (0, "bad_time", None),
        (1, "bad_temperature", None),
        (2, "not_arrays", None),
        (3, "missing_keys", "temperature_2m"),
    ]
