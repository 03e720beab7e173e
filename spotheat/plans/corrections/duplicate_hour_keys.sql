SELECT run_id, location_id, forecast_time, count(*) AS row_count, count(load_seq) < count(*) AS is_staged,
    count(DISTINCT load_seq) AS deliveries,
    count(DISTINCT concat(temperature_c, '|', price_eur_mwh)) AS value_versions
FROM (SELECT * FROM weather_hourly_raw UNION ALL BY NAME SELECT * FROM weather_hourly_incoming)
WHERE run_id IS NOT NULL AND location_id IS NOT NULL AND forecast_time IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
