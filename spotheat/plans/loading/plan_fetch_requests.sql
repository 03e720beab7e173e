WITH due AS (
    SELECT run_id, forecast_days, date_trunc('day', timezone('UTC', fetched_at))::TIMESTAMP AS midnight
    FROM load_runs
    WHERE status = 'running' AND forecast_days BETWEEN 1 AND 16
        AND (SELECT bool_or(is_active) FROM location_list)
)
SELECT run_id, 0::BIGINT AS position, 'price' AS kind, NULL AS location_id, NULL AS latitude, NULL AS longitude,
    forecast_days, timezone('UTC', midnight) AS start_utc,
    timezone('UTC', midnight + to_days(forecast_days)) AS end_utc
FROM due
UNION ALL
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY display_order, location_name, location_id),
    'forecast', location_id, latitude::DOUBLE, longitude::DOUBLE, forecast_days, NULL, NULL
FROM due JOIN location_list ON is_active
