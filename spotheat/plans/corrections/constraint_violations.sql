WITH batch_keys AS (
    SELECT run_id, location_id, forecast_time, count(*) AS n
    FROM weather_hourly_incoming
    WHERE run_id IS NOT NULL AND location_id IS NOT NULL AND forecast_time IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT count(*) - count(run_id) AS not_null_run_id,
        count(*) - count(location_id) AS not_null_location_id,
        count(*) - count(location_name) AS not_null_location_name,
        count(*) - count(latitude) AS not_null_latitude,
        count(*) - count(longitude) AS not_null_longitude,
        count(*) - count(forecast_time) AS not_null_forecast_time,
        count(*) - count(fetched_at) AS not_null_fetched_at,
        count(*) - count(source_url) AS not_null_source_url,
        count(run_id) FILTER (run_id NOT IN (SELECT run_id FROM load_runs)) AS known_run,
        count(location_id) FILTER (location_id NOT IN (SELECT location_id FROM dim_location)) AS known_location,
        count(price_eur_mwh) FILTER (temperature_c IS NULL) AS priced_has_temperature,
        (SELECT count(*) FROM batch_keys WHERE n > 1) AS key_unique_in_batch,
        (SELECT count(*) FROM batch_keys SEMI JOIN weather_hourly_raw USING (run_id, location_id, forecast_time))
            AS key_not_yet_staged
    FROM weather_hourly_incoming
)
UNPIVOT counts ON COLUMNS(*) INTO NAME constraint_name VALUE failed_rows
