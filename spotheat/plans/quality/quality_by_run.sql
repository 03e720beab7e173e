WITH counts AS (
    SELECT run_id, status, count(forecast_time) AS staged_rows, count(price_eur_mwh) AS priced_rows,
        count(*) FILTER (forecast_time > timezone('UTC', r.fetched_at)) AS future_rows,
        count(forecast_time) - count(*) FILTER (abs(temperature_c) <= 50) AS bad_temperature_rows,
        (SELECT count(*) FROM dim_location WHERE is_active) - count(DISTINCT location_id) FILTER (is_active)
            AS missing_locations
    FROM load_runs r LEFT JOIN weather_hourly_raw USING (run_id) LEFT JOIN dim_location USING (location_id)
    GROUP BY run_id, status
)
SELECT *,
    (staged_rows = 0)::INT + (priced_rows = 0)::INT + (future_rows = 0)::INT
        + (bad_temperature_rows > 0)::INT + (missing_locations > 0)::INT AS failed_checks
FROM counts
