"""Call the forecast and price APIs from Spark tasks.

Raw responses, including errors, are recorded as received and validated downstream. A request that raises is
recorded with a null status and the exception text as its payload. All requests are idempotent GETs, so task
retries are safe.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema

from spotheat.tables import FORECAST_RESPONSES, PRICE_RESPONSES, Table

MIN_ERROR_STATUS = 400
MAX_FORECAST_ATTEMPTS = 3
HORIZON_DAYS_RANGE = (1, 16)
REQUESTS_PER_CHUNK = 20_000

# Maximum number of requests whose responses a task buffers at once.
_REQUESTS_PER_BATCH = 256

# (url, timeout in seconds) -> (HTTP status, body). May raise if no response is received.
type Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the response status and body. This is the default transport."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Services:
    """Endpoint, concurrency and retry settings for the forecast and price APIs.

    At most ``tasks * calls_per_task`` requests run concurrently; ``tasks`` defaults to the cluster's core
    count. Retry backoff grows by ``retry_pause_seconds`` with each attempt. Responses are persisted after
    every ``requests_per_portion`` forecast requests, so an interruption loses at most one chunk.
    """

    forecast_url: str
    price_url: str
    transport: Transport = http_get
    timeout_seconds: float = 30
    retry_pause_seconds: float = 2
    tasks: int | None = None
    calls_per_task: int = 4
    requests_per_portion: int = REQUESTS_PER_CHUNK

    @property
    def name(self) -> str:
        """The two API hostnames, as recorded in the run ledger."""
        return " + ".join(
            urllib.parse.urlsplit(url).hostname
            for url in (self.forecast_url, self.price_url)
        )


@dataclass(frozen=True)
class RecordedResponses:
    """Recorded responses for replaying a load without calling the APIs.

    Responses are joined to their request rows, so each task receives the ones it needs. A replayed call raises
    if its response is missing or was recorded without a status.
    """

    prices: DataFrame
    forecasts: DataFrame

    def attached_to(self, requests: DataFrame, kind: str) -> DataFrame:
        """Left-join requests of one ``kind`` (``price`` or ``forecast``) to their ``recorded`` responses.

        Deduplication, aggregation and the join all share a single shuffle of that API's payloads.
        """
        response_col = struct("http_status", "payload")
        recorded_df = self.forecasts
        join_keys = ["run_id", "location_id"]
        if kind == "price":
            recorded_df = self.prices.withColumns(
                {"attempt": lit(1), "response_id": lit(0)}
            )
            join_keys = ["run_id"]
        responses_df = (
            recorded_df.where(col("attempt").between(1, MAX_FORECAST_ATTEMPTS))
            .repartition(*join_keys)
            .groupBy(*join_keys, "attempt")
            .agg(min_by(response_col, "response_id").alias("answer"))
            .groupBy(join_keys)
            .agg(collect_list(struct("attempt", "answer.*")).alias("recorded"))
        )
        return requests.join(responses_df, join_keys, "left")


def fetch_forecasts(
    requests: DataFrame, services: Services, time_zone: str
) -> DataFrame:
    """Fetch forecasts, returning one row per attempt. Try up to three times to get a successful JSON response.

    If ``requests`` has an ``attempts_made`` column, each request resumes from its next attempt.
    """

    def fetch_with_retries(request: dict) -> list[dict]:
        url = _append_query_params(
            services.forecast_url,
            latitude=request["latitude"],
            longitude=request["longitude"],
            hourly="temperature_2m",
            timezone=time_zone,
            forecast_days=request["forecast_days"],
        )
        responses = []
        for attempt in range(
            request.get("attempts_made", 0) + 1, MAX_FORECAST_ATTEMPTS + 1
        ):
            time.sleep(services.retry_pause_seconds * (attempt - 1))
            response_id = _make_response_id(
                request["run_id"], request["location_id"], attempt
            )
            response = _send_request(services, url, request, attempt)
            responses.append(
                request
                | response
                | {"response_id": response_id, "attempt": attempt, "source_url": url}
            )
            if _is_readable(response):
                break
        return responses

    return _execute_requests(requests, fetch_with_retries, services, FORECAST_RESPONSES)


def fetch_prices(requests: DataFrame, services: Services) -> DataFrame:
    """Fetch one price response per run for its window from ``start_utc`` to ``end_utc``, without retries."""

    def fetch_once(request: dict) -> list[dict]:
        start, end = (
            request[bound].astimezone(dt.UTC).isoformat()
            for bound in ("start_utc", "end_utc")
        )
        return [
            request
            | _send_request(
                services,
                _append_query_params(services.price_url, start=start, end=end),
                request,
            )
        ]

    return _execute_requests(requests, fetch_once, services, PRICE_RESPONSES)


def _execute_requests(
    requests: DataFrame,
    fetch: Callable[[dict], list[dict]],
    services: Services,
    table: Table,
) -> DataFrame:
    schema = table.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(services.calls_per_task) as pool:
            for request_batch in batched(
                (row for batch in batches for row in batch.to_pylist()),
                _REQUESTS_PER_BATCH,
            ):
                responses = [
                    response
                    for attempts in pool.map(fetch, request_batch)
                    for response in attempts
                ]
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    num_partitions = (
        services.tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    return requests.repartition(num_partitions, "run_id", "location_id").mapInArrow(
        fetch_partition, schema
    )


def _send_request(
    services: Services, url: str, request: dict, attempt: int = 1
) -> dict:
    try:
        if "recorded" in request:
            status, body = _replay_response(request["recorded"] or [], attempt)
        else:
            status, body = services.transport(url, services.timeout_seconds)
    except Exception as error:
        status, body = None, f"{type(error).__name__}: {error}"
    return {
        "http_status": status,
        "payload": body,
        "received_at": dt.datetime.now(dt.UTC),
    }


def _replay_response(
    recorded_responses: list[dict], attempt: int
) -> tuple[int, str | None]:
    for response in recorded_responses:
        if response["attempt"] == attempt and response["http_status"] is not None:
            return response["http_status"], response["payload"]
    raise TimeoutError(f"no answer to attempt {attempt}")


def _append_query_params(url: str, **parameters: object) -> str:
    return f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode(parameters)}"


def _is_readable(answer: dict) -> bool:
    if answer["http_status"] is None or answer["http_status"] >= MIN_ERROR_STATUS:
        return False
    try:
        # ``int`` rejects NaN and Infinity, which Python would otherwise accept as JSON.
        json.loads(answer["payload"] or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return True


def _make_response_id(run_id: str, location_id: str, attempt: int) -> int:
    """Return a deterministic ID that is stable across task retries and needs no coordination between tasks."""
    digest = hashlib.blake2b(
        json.dumps([run_id, location_id, attempt]).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, signed=True)
