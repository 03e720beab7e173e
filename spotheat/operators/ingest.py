"""Plan fetch requests, build priced staging rows from validated responses, and compute run outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from spotheat.functions.clock import UTC, to_local_date, local_to_epoch_seconds
from spotheat.functions.labels import ERROR, SUCCESS
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger, responses
from spotheat.operators.locations import (
    filter_active,
    display_order,
    filter_known,
    with_attributes,
)
from spotheat.operators.prices import key_prices_by_local_time
from spotheat.operators.responses import (
    HTTP_ERROR,
    NOT_JSON,
    OK,
    REQUEST_KEY,
    classify_response_error,
    format_error_message,
)
from spotheat.operators.scaling import broadcast_if_small, with_position
from spotheat.operators.staging import IDENTITY_COLUMNS
from spotheat.sources.services import MAX_FORECAST_ATTEMPTS, HORIZON_DAYS_RANGE
from spotheat.tables import LOAD_TOTALS, RUN_HOUR, get_location_bucket


def has_valid_horizon() -> Column:
    """Return whether a run's ``forecast_days`` is within the range the forecast service supports."""
    return col("forecast_days").between(*HORIZON_DAYS_RANGE)


def with_price_window(runs: DataFrame, zone: str = UTC) -> DataFrame:
    """Add ``start_utc`` and ``end_utc``, covering the run's horizon in whole days of ``zone`` from its start date."""
    start_date = to_local_date("fetched_at", zone)
    bounds = {
        "start_utc": start_date,
        "end_utc": date_add(start_date, col("forecast_days")),
    }
    return runs.withColumns(
        {
            name: timestamp_seconds(
                local_to_epoch_seconds(day.cast("timestamp_ntz"), zone)
            )
            for name, day in bounds.items()
        }
    )


def build_fetch_requests(
    runs: DataFrame, locations: DataFrame, price_zone: str = UTC
) -> DataFrame:
    """Build each open run's requests: prices at position 0, then a forecast per active location in display order.

    Locations are numbered once. The few open runs are collected into one array and exploded per
    location, which avoids shuffling the locations again.
    """
    due_runs = ledger.get_open_runs(runs).filter(has_valid_horizon())
    active_locations = filter_active(locations).select(
        "location_id", "location_name", "latitude", "longitude", "display_order"
    )
    due_runs_array = due_runs.agg(
        collect_list(struct("run_id", "forecast_days"))
    ).scalar()
    forecast_requests = (
        with_position(active_locations, display_order())
        .withColumn("due_runs", due_runs_array)
        .select("position", "location_id", "latitude", "longitude", inline("due_runs"))
        .withColumn("kind", lit("forecast"))
    )
    price_requests = with_price_window(
        due_runs.filter(active_locations.exists()), price_zone
    ).withColumns({"position": lit(0).cast("bigint"), "kind": lit("price")})
    return price_requests.unionByName(
        forecast_requests, allowMissingColumns=True
    ).select(
        "run_id",
        "position",
        "kind",
        "location_id",
        "latitude",
        "longitude",
        "forecast_days",
        "start_utc",
        "end_utc",
    )


def get_request_progress(forecasts: DataFrame) -> DataFrame:
    """Return ``calls``, ``attempts_made`` and ``is_settled`` for each request with landed responses.

    A request is settled once it has a parseable response or has exhausted its retries.
    """
    is_terminal = classify_response_error().isNull() | (
        col("attempt") >= MAX_FORECAST_ATTEMPTS
    )
    return forecasts.groupBy(REQUEST_KEY).agg(
        count("*").alias("calls"),
        F.max("attempt").alias("attempts_made"),
        bool_or(is_terminal).alias("is_settled"),
    )


def get_pending_requests(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the forecast requests not yet settled by the landed ``forecasts``, with their ``attempts_made``."""
    progress = requests.join(get_request_progress(forecasts), REQUEST_KEY, "left")
    attempts_made = greatest("attempts_made", lit(0)).alias("attempts_made")
    return progress.filter(~col("is_settled").eqNullSafe(True)).select(
        *requests.columns, attempts_made
    )


def assign_request_chunks(
    requests: DataFrame, chunk_size: int, num_buckets: int = 1
) -> DataFrame:
    """Add ``portion``, a zero-based index of chunks of ``chunk_size`` requests, clustered by run and location bucket."""
    planned = requests.withColumnRenamed("position", "planned")
    numbered = with_position(
        planned, ["run_id", get_location_bucket(num_buckets), "planned"]
    )
    chunked = numbered.withColumn("portion", floor((col("position") - 1) / chunk_size))
    return chunked.drop("position").withColumnRenamed("planned", "position")


def get_request_outcomes(forecasts: DataFrame) -> DataFrame:
    """Return each settled request's ``attempts`` and ``outcome`` (``loaded``, ``invalid`` or ``gave_up``)."""
    parseable_response = when(
        ~col("verdict").isin(HTTP_ERROR, NOT_JSON),
        struct("attempt", "response_id", "verdict"),
    )
    first_responses = (
        responses.validate_forecasts(forecasts)
        .groupBy(REQUEST_KEY)
        .agg(F.min(parseable_response).alias("answer"))
    )
    verdict = col("answer.verdict")
    return first_responses.select(
        *REQUEST_KEY,
        coalesce("answer.attempt", lit(MAX_FORECAST_ATTEMPTS)).alias("attempts"),
        when(verdict.isNull(), "gave_up")
        .when(verdict == OK, "loaded")
        .otherwise("invalid")
        .alias("outcome"),
    )


def get_priced_runs(runs: DataFrame, price_responses: DataFrame) -> DataFrame:
    """Return the open runs that have a parseable price response and can therefore be loaded."""
    priced_run_ids = price_responses.filter(classify_response_error().isNull()).select(
        "run_id"
    )
    return (
        ledger.get_open_runs(runs)
        .join(priced_run_ids, "run_id", "left_semi")
        .select("run_id", "fetched_at")
    )


def get_loadable_responses(
    accepted: DataFrame, loadable_runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the valid accepted responses for active locations in ``loadable_runs`` (see ``get_priced_runs``).

    Locations are explicitly broadcast if small: above its low auto-broadcast threshold, Spark would shuffle all hourly data.
    """
    valid_responses = accepted.filter(col("verdict") == OK).join(
        loadable_runs, "run_id"
    )
    active_locations = broadcast_if_small(
        filter_active(locations).select("location_id", *IDENTITY_COLUMNS)
    )
    return with_attributes(valid_responses, active_locations, *IDENTITY_COLUMNS)


def build_priced_entries(
    loadable_responses: DataFrame, price_points: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode responses into one row per time entry and join the run's price on the exact timestamp.

    ``superseded`` flags an entry whose timestamp is repeated later in the same response. Sorting within
    the array detects these duplicates without shuffling the exploded rows.
    """
    sorted_hours = sort_array("hours")
    next_times = F.slice("hours.forecast_time", 2, size("hours")).alias("next_time")
    return (
        loadable_responses.withColumn("hours", sorted_hours)
        .select(
            *loadable_responses.drop("hours").columns,
            inline(arrays_zip("hours", next_times)),
        )
        .select("*", "hours.forecast_time", "hours.temperature_c")
        .withColumn("superseded", col("forecast_time").eqNullSafe(col("next_time")))
        .drop("hours", "next_time")
        .join(key_prices_by_local_time(price_points, rules.time_zone), RUN_HOUR, "left")
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each run, location and timestamp, even if its value is null."""
    return entries.filter(~col("superseded"))


def compute_run_outcomes(
    runs: DataFrame,
    locations: DataFrame,
    validated_prices: DataFrame,
    validated_forecasts: DataFrame,
    loadable_responses: DataFrame,
    entries: DataFrame,
    price_points: DataFrame,
) -> DataFrame:
    """Compute the load totals, ``status`` and ``message`` for every open run.

    A run succeeds if every active location loaded; missing prices alone do not fail it. Entries are
    counted before deduplication. A failed run's message includes the underlying error.
    """
    is_unparseable = col("verdict").isin(HTTP_ERROR, NOT_JSON)
    price_errors = validated_prices.select(
        "run_id",
        (~is_unparseable).alias("has_prices"),
        when(is_unparseable, format_error_message()).alias("price_fault"),
    )
    error_message = concat_ws(": ", "location_id", format_error_message()).alias(
        "quote"
    )
    last_error = F.min(
        struct("location_id", -col("attempt").cast("bigint"), error_message)
    )["quote"]
    forecast_errors = (
        filter_known(responses.refused(validated_forecasts), filter_active(locations))
        .join(loadable_responses, REQUEST_KEY, "left_anti")
        .groupBy("run_id")
        .agg(last_error.alias("forecast_fault"))
    )
    entry_totals = entries.groupBy("run_id").agg(
        count("*").alias("rows_loaded"),
        count_if(col("price_eur_mwh").isNull()).alias("missing_price_rows"),
    )
    totals = (
        ledger.get_open_runs(runs)
        .select(
            "run_id",
            "forecast_days",
            filter_active(locations).agg(count("*")).scalar().alias("locations"),
        )
        .join(price_errors, "run_id", "left")
        .join(forecast_errors, "run_id", "left")
        .join(
            loadable_responses.groupBy("run_id").agg(
                count("*").alias("loaded_locations")
            ),
            "run_id",
            "left",
        )
        .join(
            price_points.groupBy("run_id").agg(count("*").alias("price_points")),
            "run_id",
            "left",
        )
        .join(entry_totals, "run_id", "left")
        .fillna(0)
        .fillna(False)
        .withColumn("failed_locations", col("locations") - col("loaded_locations"))
    )
    no_prices_message = lit("The price service gave no readable answer.")
    no_forecast_message = format_string(
        "%d of %d locations have no usable forecast.", "failed_locations", "locations"
    )
    failure_message = (
        when(col("locations") == 0, "No location is active.")
        .when(
            ~col("has_prices") & ~has_valid_horizon(),
            format_string("No forecast has %d days.", "forecast_days"),
        )
        .when(~col("has_prices"), concat_ws(" ", no_prices_message, "price_fault"))
        .when(
            col("failed_locations") > 0,
            concat_ws(" ", no_forecast_message, "forecast_fault"),
        )
    )
    success_message = format_string(
        "Loaded %d locations: %d rows, %d without a price.",
        "locations",
        "rows_loaded",
        "missing_price_rows",
    )
    return totals.select(
        *LOAD_TOTALS.columns,
        when(failure_message.isNull(), SUCCESS).otherwise(ERROR).alias("status"),
        coalesce(failure_message, success_message).alias("message"),
    )


def compute_fetch_outcomes(
    runs: DataFrame, locations: DataFrame, prices: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each open run's failure ``cause`` and forecast call counts from its fetched responses.

    The cause is the first of ``setup``, ``prices`` and ``forecast`` that applies. ``failed_location_id`` is the
    first location, in request order, without a valid response.
    """
    priced_runs = get_priced_runs(runs, prices).select(
        "run_id", lit(True).alias("has_prices")
    )
    valid_responses = responses.validate_forecasts(forecasts).filter(
        col("verdict") == OK
    )
    failures = (
        build_fetch_requests(runs.join(priced_runs, "run_id", "left_semi"), locations)
        .filter(col("kind") == "forecast")
        .join(valid_responses, REQUEST_KEY, "left_anti")
        .groupBy("run_id")
        .agg(min_by("location_id", "position").alias("failed_location_id"))
    )
    call_counts = forecasts.groupBy("run_id").agg(
        count("*").alias("forecast_calls"),
        count_if(col("http_status").isNull()).alias("raised_calls"),
    )
    cause = (
        when(~col("is_possible"), "setup")
        .when(col("has_prices").isNull(), "prices")
        .when(col("failed_location_id").isNotNull(), "forecast")
    )
    has_valid_setup = has_valid_horizon() & (
        filter_active(locations).agg(count("*")).scalar() > 0
    )
    return (
        ledger.get_open_runs(runs)
        .select("run_id", has_valid_setup.alias("is_possible"))
        .join(priced_runs, "run_id", "left")
        .join(call_counts, "run_id", "left")
        .join(failures, "run_id", "left")
        .select(
            "run_id",
            cause.alias("cause"),
            "forecast_calls",
            "raised_calls",
            "failed_location_id",
        )
        .fillna(0)
    )
