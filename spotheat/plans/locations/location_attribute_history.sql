WITH first_rows AS (
    SELECT location_id, run_id, r.fetched_at, location_name, latitude, longitude
    FROM weather_hourly_raw JOIN load_runs r USING (run_id)
    QUALIFY forecast_time = min(forecast_time) OVER (PARTITION BY location_id, run_id)
),
marked AS (
    SELECT *, (location_name, latitude, longitude) IS DISTINCT FROM lag((location_name, latitude, longitude))
        OVER (PARTITION BY location_id ORDER BY fetched_at, run_id) AS is_change
    FROM first_rows
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY location_id ORDER BY fetched_at, run_id)::INT AS version
    FROM marked
)
SELECT location_id, version, location_name, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    count(*) AS runs, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY location_id ORDER BY version) AS valid_to
FROM numbered
GROUP BY location_id, version, location_name, latitude, longitude
