WITH readings AS (
    SELECT * FROM weather_hourly_raw WHERE abs(temperature_c) <= 50
),
medians AS (
    SELECT run_id, forecast_time, len(sorted) AS peers,
        (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) * 0.5 AS middle
    FROM (SELECT run_id, forecast_time, list_sort(list(temperature_c)) AS sorted FROM readings GROUP BY ALL)
)
SELECT run_id, location_id, forecast_time, temperature_c::DOUBLE AS temperature_c, peers,
    middle::DOUBLE AS median_temp_c, (temperature_c - middle)::DOUBLE AS deviation_c
FROM readings JOIN medians USING (run_id, forecast_time)
WHERE peers >= 5 AND abs(temperature_c - middle) > 12
