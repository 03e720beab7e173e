WITH distinct_readings AS (
    SELECT DISTINCT location_id, forecast_time, fetched_at, load_seq,
        if(temperature_c < 7, 'heating', if(temperature_c > 23, 'ventilation', 'none')) AS need
    FROM weather_hourly_incoming
    WHERE location_id IS NOT NULL AND forecast_time IS NOT NULL
        AND fetched_at IS NOT NULL AND temperature_c IS NOT NULL
),
compared AS (
    SELECT *, need <> lag(need) OVER (PARTITION BY location_id, forecast_time ORDER BY fetched_at, load_seq)
        AS is_change
    FROM distinct_readings
)
SELECT location_id, forecast_time, count(*) AS readings, count(*) FILTER (is_change) AS changes,
    first(need ORDER BY fetched_at, load_seq) AS first_action,
    last(need ORDER BY fetched_at, load_seq) AS last_action,
    max(fetched_at) FILTER (is_change) AS last_changed_at
FROM compared
GROUP BY location_id, forecast_time
HAVING changes > 0
