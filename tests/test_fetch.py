"""Tests for request planning and fetching from mock services."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock
from urllib.parse import parse_qs, urlencode, urlsplit

import pytest
from spotheat.sources.services import Services, _send_request
from spotheat.tables import (
    FORECAST_RESPONSES,
    LOCATION_LIST,
    LOCATIONS,
    PRICE_RESPONSES,
    RUNS,
    STAGING,
)
from tests.rows import (
    create_df,
    location,
    prices,
    run,
    values,
)
from tests.stand_in import (
    FORECAST_URL,
    PRICE_URL,
    make_mock_services,
    make_mock_transport,
)


@pytest.fixture
def sites(spark):
    rows = [
        location("a"),
        location("b", latitude=58.5),
        location("c", latitude=59),
        location("d", is_active=False),
    ]
    return create_df(LOCATION_LIST, rows)


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (
            urllib.response.addinfourl(
                io.BytesIO("°C".encode()), {}, FORECAST_URL, 200
            ),
            (200, "°C"),
        ),
        (
            urllib.error.HTTPError(FORECAST_URL, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (
            urllib.error.URLError("no route"),
            (None, "URLError: <urlopen error no route>"),
        ),
        (TimeoutError("too slow"), (None, "TimeoutError: too slow")),
    ],
)
def test_http_transport_converts_errors_to_responses(monkeypatch, outcome, expected):
    monkeypatch.setattr(urllib.request, "urlopen", Mock(side_effect=[outcome]))
    response = _send_request(
        Services(FORECAST_URL, PRICE_URL), FORECAST_URL, request={}
    )
    assert (response["http_status"], response["payload"]) == expected


@pytest.fixture
def counted(tmp_path):
    """Return mock services that log calls to a file, and a function that counts them by latitude and clears the log."""
    log_path = tmp_path / "calls"
    mock_transport = make_mock_transport(
        {"latitude=2.": [(503, "")], "latitude=4.": [(503, "")] * 3}
    )

    def transport(url, timeout_seconds):
        with open(log_path, "a") as log_file:
            log_file.write(
                parse_qs(urlsplit(url).query)
                .get("latitude", ["prices"])[0]
                .partition(".")[0]
                + "\n"
            )
        return mock_transport(url, timeout_seconds)

    def pop_call_counts() -> Counter:
        call_counts = Counter(log_path.read_text().split())
        log_path.write_text("")
        return call_counts

    return (
        replace(make_mock_services(), transport=transport, requests_per_portion=2),
        pop_call_counts,
    )
