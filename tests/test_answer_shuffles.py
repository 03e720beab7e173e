"""Tests that ingestion minimizes shuffling of payloads and their parsed hourly data, since both are wide."""

from __future__ import annotations

import pytest
from spotheat.operators import responses
from spotheat.operators.ingest import get_loadable_responses
from spotheat.operators.scaling import checkpoint
from spotheat.sources.services import RecordedResponses
from spotheat.tables import (
    FORECAST_RESPONSES,
    LOCATION_LIST,
    PRICE_RESPONSES,
    RUNS,
    STAGING,
)
from tests.physical import count_shuffled_rows
from tests.rows import (
    forecast,
    make_forecast_payload,
    create_df,
    hour,
    location,
    prices,
    run,
    values,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

# The service responses in these tests are synthetic.
PAYLOAD = make_forecast_payload([2, 3], [1, 2])
RESPONSE_ROWS = [
    forecast(response_id, PAYLOAD, location_id=f"{response_id:02}", attempt=2)
    for response_id in range(20)
]
LOCATION_ROWS = [location(response["location_id"]) for response in RESPONSE_ROWS]


def validate_and_checkpoint(rows):
    return checkpoint(responses.validate_forecasts(create_df(FORECAST_RESPONSES, rows)))


def test_response_selection_shuffles_only_requests_with_multiple_responses():
    accepted_df = responses.get_accepted_responses(
        validate_and_checkpoint(
            [*RESPONSE_ROWS, forecast(20, PAYLOAD, location_id="00")]
        )
    )
    assert 1 <= count_shuffled_rows(accepted_df, "hours") <= 2
    assert values(accepted_df, "response_id") == list(range(1, 21))


def test_location_join_does_not_shuffle_responses():
    runs_df = create_df(RUNS, [run()]).select("run_id", "fetched_at").hint("broadcast")
    locations_df = create_df(
        LOCATION_LIST, [*LOCATION_ROWS[:2], LOCATION_ROWS[2] | {"is_active": False}]
    )
    loadable_df = get_loadable_responses(
        validate_and_checkpoint(RESPONSE_ROWS), runs_df, locations_df
    )
    assert count_shuffled_rows(loadable_df, "hours") == 0
    assert values(loadable_df, "response_id", "location_name", "latitude") == [
        (0, "00", 58),
        (1, "01", 58),
    ]


def test_recorded_payloads_are_shuffled_once_and_only_for_requested_service():
    forecasts_df = create_df(
        FORECAST_RESPONSES,
        [*RESPONSE_ROWS, forecast(20, "later", location_id="00", attempt=2)],
    )
    recording = RecordedResponses(
        create_df(PRICE_RESPONSES, [prices({0: 100})]), forecasts_df
    )
    assert (
        count_shuffled_rows(
            recording.attached_to(create_df(RUNS, [run()]), "price"), "payload"
        )
        == 1
    )
    requests_df = recording.attached_to(
        create_df(FORECAST_RESPONSES, RESPONSE_ROWS).select(responses.REQUEST_KEY),
        "forecast",
    )
    assert count_shuffled_rows(requests_df, "payload") == 21
    assert [request.recorded for request in requests_df.collect()] == [
        [(2, 200, PAYLOAD)]
    ] * 20


def test_deduplication_shuffles_only_duplicate_responses():
    validated_df = responses.validate_forecasts(
        create_df(FORECAST_RESPONSES, [*RESPONSE_ROWS, RESPONSE_ROWS[0]])
    )
    assert 1 <= count_shuffled_rows(validated_df, "response_id") <= 2
    assert values(validated_df, "response_id", "verdict") == [
        (response_id, "ok") for response_id in range(20)
    ]
