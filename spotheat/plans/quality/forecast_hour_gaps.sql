SELECT run_id, location_id, forecast_time AS last_before, lead(forecast_time) OVER series AS first_after,
    ceil((lead(epoch_second) OVER series - epoch_second) / 3600)::BIGINT - 1 AS missing_hours
FROM weather_hourly_raw JOIN local_instants USING (forecast_time)
WINDOW series AS (PARTITION BY run_id, location_id ORDER BY forecast_time)
QUALIFY missing_hours > 0
