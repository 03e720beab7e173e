"""Parse and validate raw responses from the forecast and price services. Malformed payloads never raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exists,
    format_string,
    from_json,
    inline,
    lit,
    map_keys,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DecimalType

from spotheat.functions.labels import concat_matching_labels
from spotheat.functions.parsing import (
    with_pushdown_barrier,
    is_json,
    is_number,
    parse_clock_time,
    parse_decimal,
)
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.scaling import split_by_duplicate_keys
from spotheat.sources.services import MIN_ERROR_STATUS, MAX_FORECAST_ATTEMPTS
from spotheat.tables import CELSIUS, EUROS

OK = "ok"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
REQUEST_KEY = ["run_id", "location_id"]

# Variants preserve numbers as written but reject objects with duplicate keys, so a payload that yields
# no variant is parsed again as strings.
_FORECAST_PAYLOAD_SCHEMA = "hourly struct<time: variant, temperature_2m: variant>"
_SERIES_FIELDS = ("time", "temperature_2m")
_POINT_FIELDS = ("timestamp", "price")

# Twelve digits of epoch seconds always fit a timestamp; the large scale keeps fractions from rounding up.
_EPOCH_SECONDS_TYPE = DecimalType(38, 26)


def classify_response_error() -> Column:
    """Return ``http_error`` or ``not_json`` for an unreadable response, otherwise null."""
    is_http_error = col("http_status").isNull() | (
        col("http_status") >= MIN_ERROR_STATUS
    )
    return when(is_http_error, HTTP_ERROR).when(~is_json(col("payload")), NOT_JSON)


def validate_forecasts(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``verdict``, ``missing_keys`` and, if valid, parsed ``hours``.

    The verdict is the first failed check, from HTTP status down to individual values. ``hours`` zips the
    payload's two arrays. ``payload`` is retained only for rejected responses, for quarantine. Only potential
    duplicates are shuffled and sorted, so tasks do not have to buffer the payloads they read.
    """
    possible_duplicates, unique_responses = split_by_duplicate_keys(
        responses, ["response_id"]
    )
    deduplicated = unique_responses.union(
        possible_duplicates.dropDuplicates(["response_id"])
    )
    hourly = col("hourly")
    parsed_as_variant = (
        hourly["time"].isNotNull() & hourly["temperature_2m"].isNotNull()
    )

    def extract_series(name: str) -> Column:
        fallback = from_json("payload", f"hourly struct<{name}: array<string>>")[
            "hourly"
        ][name]
        return when(
            parsed_as_variant, hourly[name].try_cast("array<string>")
        ).otherwise(fallback)

    hourly_keys = map_keys(from_json("payload", "hourly map<string, string>")["hourly"])
    extracted = (
        deduplicated.select(
            with_pushdown_barrier(**{name: col(name) for name in responses.columns})
        )
        .withColumn("hourly", from_json("payload", _FORECAST_PAYLOAD_SCHEMA)["hourly"])
        .withColumns(
            {
                "time_texts": extract_series("time"),
                "temperature_texts": extract_series("temperature_2m"),
                "members": when(parsed_as_variant, lit(list(_SERIES_FIELDS))).otherwise(
                    hourly_keys
                ),
            }
        )
    )
    parsed = extracted.withColumns(
        {
            "absent": concat_matching_labels(
                {name: ~array_contains("members", name) for name in _SERIES_FIELDS},
                ", ",
            ),
            "forecast_time": transform("time_texts", parse_clock_time),
            "position": transform("time_texts", lambda _, index: index),
            "temperature_c": transform(
                "temperature_texts", lambda text: parse_decimal(text, CELSIUS)
            ),
        }
    )
    content_error = (
        when(col("members").isNull(), "no_hourly")
        .when(col("absent") != "", "missing_keys")
        .when(
            col("time_texts").isNull() | col("temperature_texts").isNull(), "not_arrays"
        )
        .when(size("time_texts") != size("temperature_texts"), "length_mismatch")
        .when(_count_non_null("forecast_time") < size("time_texts"), "bad_time")
        .when(
            _count_non_null("temperature_c") < _count_non_null("temperature_texts"),
            "bad_temperature",
        )
    )
    error = col("fault")
    return parsed.withColumn(
        "fault", coalesce(classify_response_error(), content_error)
    ).select(
        *(column for column in responses.columns if column != "payload"),
        with_pushdown_barrier(
            payload=when(error.isNotNull(), col("payload")),
            verdict=coalesce(error, lit(OK)),
            missing_keys=when(error == "missing_keys", col("absent")),
            hours=when(
                error.isNull(), arrays_zip("forecast_time", "position", "temperature_c")
            ),
        ),
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation and must not be loaded."""
    return validated.filter(col("verdict") != OK)


def explode_forecast_entries(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per 0-based array position. Duplicate timestamps are retained."""
    entries = validated.select("response_id", *REQUEST_KEY, inline("hours"))
    return entries.select(
        "response_id", "position", *REQUEST_KEY, "forecast_time", "temperature_c"
    )


def get_accepted_responses(validated: DataFrame) -> DataFrame:
    """Return the earliest readable response for each request, by attempt number.

    Retries stop at the first readable response, so a later one never replaces it, even if its content
    is invalid. Only potential duplicates on the request key are shuffled.
    """
    response_columns = ["attempt", "response_id", "source_url", "verdict", "hours"]
    readable = validated.filter(~col("verdict").isin(HTTP_ERROR, NOT_JSON)).select(
        *REQUEST_KEY, *response_columns
    )
    possible_duplicates, unique = split_by_duplicate_keys(readable, REQUEST_KEY)
    earliest = min_by(
        struct(*response_columns), struct("attempt", "response_id")
    ).alias("answer")
    return unique.union(
        possible_duplicates.groupBy(REQUEST_KEY)
        .agg(earliest)
        .select(*REQUEST_KEY, "answer.*")
    )


def resolve_attempts(
    responses: DataFrame, max_attempts: int = MAX_FORECAST_ATTEMPTS
) -> DataFrame:
    """Return each request's response counts, accepted response and outcome: ``fetched``, ``retry`` or ``gave_up``.

    Payloads are reduced to a readability flag before the shuffle.
    """
    response_metadata = struct("attempt", "response_id", "source_url")
    readable = when(classify_response_error().isNull(), response_metadata).alias(
        "readable"
    )
    request_summary = (
        responses.select(*REQUEST_KEY, "response_id", "attempt", readable)
        .distinct()
        .groupBy(REQUEST_KEY)
        .agg(
            count("*").alias("responses"),
            count_if(col("readable").isNull()).alias("unreadable"),
            F.min("readable").alias("accepted"),
            F.max("attempt").alias("last_attempt"),
        )
    )
    outcome = (
        when(col("accepted").isNotNull(), "fetched")
        .when(col("last_attempt") >= max_attempts, "gave_up")
        .otherwise("retry")
    )
    return request_summary.select(
        *REQUEST_KEY,
        "responses",
        "unreadable",
        col("accepted.response_id").alias("accepted_response_id"),
        col("accepted.attempt").alias("accepted_attempt"),
        "accepted.source_url",
        outcome.alias("outcome"),
    )


def format_error_message() -> Column:
    """Format a validated response's rejection reason. With no HTTP status, the payload is the exception message."""
    return (
        when(col("http_status").isNull(), coalesce("payload", lit("no answer")))
        .when(
            col("verdict") == HTTP_ERROR, format_string("HTTP status %d", "http_status")
        )
        .otherwise(col("verdict"))
    )


def get_first_readable_responses(price_responses: DataFrame) -> DataFrame:
    """Return each run's earliest readable price response, or its earliest response if none is readable."""
    sort_key = struct(
        classify_response_error().isNotNull(), struct("*").alias("answer")
    )
    return (
        price_responses.groupBy("run_id")
        .agg(F.min(sort_key).alias("first"))
        .select("first.answer.*")
    )


def validate_prices(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``verdict`` to price responses. Valid JSON with no series for the configured price area is ``ok``.

    Two verdicts record dropped data without blocking the load: ``not_array`` for a series that is not an
    array, and ``out_of_range`` for a timestamp or price that does not fit the staging schema.
    """

    def is_out_of_range(point: Column) -> Column:
        return (
            _parse_epoch_second(point["timestamp"]).isNull()
            | parse_decimal(point["price"], EUROS).isNull()
        )

    content_error = when(
        col("points").isNull() & _parse_price_series(rules, "string").isNotNull(),
        "not_array",
    ).when(exists("points", is_out_of_range), "out_of_range")
    verdict = with_pushdown_barrier(
        verdict=coalesce(classify_response_error(), content_error, lit(OK))
    )
    return responses.withColumn("points", _extract_numeric_points(rules)).select(
        *responses.columns, verdict
    )


def parse_raw_prices(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract the configured area's raw ``price`` per run and ``epoch_second``, without range-checking it.

    Points with a non-numeric timestamp or price are skipped; the rest are deduplicated by timestamp,
    keeping the last. Sub-hourly points are retained, with no averaging or gap filling. Timestamps of
    more than twelve digits are dropped as out of range; ``validate_prices`` reports them.
    """
    return (
        responses.filter(classify_response_error().isNull())
        .select(
            "run_id",
            posexplode(_extract_numeric_points(rules)).alias("position", "point"),
        )
        .groupBy(
            "run_id", _parse_epoch_second(col("point.timestamp")).alias("epoch_second")
        )
        .agg(max_by("point.price", "position").alias("price"))
        .filter(col("epoch_second").isNotNull())
    )


def price_points(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast ``parse_raw_prices`` output to the staging type. Overflow yields null, not an earlier point's price."""
    price = parse_decimal(col("price"), EUROS).alias("price_eur_mwh")
    return parse_raw_prices(responses, rules).select("run_id", "epoch_second", price)


def _parse_price_series(rules: Rules, data_type: str) -> Column:
    return from_json("payload", f"data struct<`{rules.price_area}`: {data_type}>")[
        "data"
    ][rules.price_area]


def _extract_numeric_points(rules: Rules) -> Column:
    """Extract timestamp and price as strings, keeping only the points where both are numeric."""

    def extract_fields(point: Column) -> Column:
        return struct(
            *(
                try_variant_get(point, f"$.{name}", "string").alias(name)
                for name in _POINT_FIELDS
            )
        )

    points = coalesce(
        transform(_parse_price_series(rules, "array<variant>"), extract_fields),
        transform(
            _parse_price_series(rules, "array<string>"),
            lambda text: from_json(text, "timestamp string, price string"),
        ),
    )
    return F.filter(
        points, lambda point: is_number(point["timestamp"]) & is_number(point["price"])
    )


def _parse_epoch_second(text: Column) -> Column:
    return parse_decimal(text, _EPOCH_SECONDS_TYPE).cast("bigint")


def _count_non_null(array_column: str) -> Column:
    return size(array_compact(array_column))
