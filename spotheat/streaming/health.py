"""Forecast service health metrics: timeouts, errors and retries in ten-minute tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from spotheat import tables
from spotheat.functions.clock import to_local_date
from spotheat.operators.responses import HTTP_ERROR, NOT_JSON, classify_response_error
from spotheat.sources.warehouse import Draft, Warehouse
from spotheat.streaming.runner import publish_batches
from spotheat.streaming.summaries import append_and_summarize
from spotheat.tables import Partitioning, Table, optional, required

WINDOW = "10 minutes"
TIMEOUT = "timeout"

_BY_DAY = Partitioning("day", lambda: to_local_date("window_start").cast("string"))

DELIVERIES = Table(
    "monitor.deliveries",
    [
        required("response_id", tables.BIGINT),
        required("window_start", tables.TIMESTAMP),
        required("attempt", tables.INT),
        optional("fault", tables.TEXT),
    ],
    key=["response_id"],
    partitioning=_BY_DAY,
)

FETCH_HEALTH = Table(
    "monitor.fetch_health",
    [
        required("window_start", tables.TIMESTAMP),
        required("responses", tables.BIGINT),
        required("timeouts", tables.BIGINT),
        required("http_errors", tables.BIGINT),
        required("garbled", tables.BIGINT),
        required("retries", tables.BIGINT),
    ],
    key=["window_start"],
    partitioning=_BY_DAY,
)


def deliveries(responses: DataFrame) -> DataFrame:
    """Return each response's time window, attempt number and error type, without the payload."""
    error_type = when(col("http_status").isNull(), TIMEOUT).otherwise(
        classify_response_error()
    )
    window_start = window("received_at", WINDOW)["start"]
    return responses.select(
        "response_id",
        window_start.alias("window_start"),
        "attempt",
        error_type.alias("fault"),
    )


def fetch_health(delivered: DataFrame) -> DataFrame:
    """Count responses, errors and retries per window, ignoring duplicate responses."""
    error_types = {"timeouts": TIMEOUT, "http_errors": HTTP_ERROR, "garbled": NOT_JSON}
    return (
        delivered.distinct()
        .groupBy("window_start")
        .agg(
            count("*").alias("responses"),
            *(
                count_if(col("fault") == error_type).alias(metric)
                for metric, error_type in error_types.items()
            ),
            count_if(col("attempt") > 1).alias("retries"),
        )
    )


def follow_deliveries(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``FETCH_HEALTH`` from a stream of forecast responses.

    A duplicate has the same ``received_at`` as the original, so it is deduplicated within that day's
    partition no matter how late it arrives.
    """

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        return append_and_summarize(
            warehouse,
            DELIVERIES,
            deliveries(batch_df).distinct(),
            FETCH_HEALTH,
            fetch_health,
        )

    return publish_batches(warehouse, "health", responses, process_batch, every)
