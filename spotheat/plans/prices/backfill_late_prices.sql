WITH offers AS (
    SELECT run_id, s.fetched_at, forecast_time, max(price_eur_mwh) AS price
    FROM weather_hourly_raw JOIN successes s USING (run_id)
    WHERE price_eur_mwh IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT w.run_id, w.location_id, w.forecast_time, o.price::DOUBLE AS price_eur_mwh, o.run_id AS source_run_id,
    (epoch_us(o.fetched_at) - epoch_us(r.fetched_at)) // 1000000 AS wait_seconds
FROM weather_hourly_raw w
LEFT JOIN load_runs r ON r.run_id = w.run_id
LEFT JOIN offers o ON o.forecast_time = w.forecast_time AND o.fetched_at > r.fetched_at
WHERE w.price_eur_mwh IS NULL
QUALIFY row_number() OVER (
    PARTITION BY w.run_id, w.location_id, w.forecast_time ORDER BY o.fetched_at, o.run_id
) = 1
