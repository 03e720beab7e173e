"""Mock forecast and price services that respond based on the URL, so tests need no network access."""

from __future__ import annotations

from spotheat.sources.services import Services
from tests.rows import make_forecast_payload, prices

FORECAST_URL = "https://forecast.example/hours"
PRICE_URL = "https://spot.example/prices"


def make_mock_transport(
    failures: dict[str, list[tuple[int | None, str | None]]] | None = None,
):
    """Build a mock transport. ``failures`` maps URL substrings to the responses to return before succeeding."""
    forecast_payload = make_forecast_payload([2, 3], [1, 15])
    price_payload = prices({0: 100, 1: 40})["payload"]
    request_counts = {}

    def transport(url, timeout_seconds):
        request_counts[url] = request_counts.get(url, 0) + 1
        failure_responses = next(
            (
                responses
                for substring, responses in (failures or {}).items()
                if substring in url
            ),
            [],
        )
        if request_counts[url] <= len(failure_responses):
            return failure_responses[request_counts[url] - 1]
        return 200, forecast_payload if url.startswith(FORECAST_URL) else price_payload

    return transport


def make_mock_services(
    failures: dict[str, list[tuple[int | None, str | None]]] | None = None,
) -> Services:
    return Services(
        FORECAST_URL,
        PRICE_URL,
        make_mock_transport(failures),
        retry_pause_seconds=0,
        tasks=2,
    )
