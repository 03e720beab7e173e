WITH shown AS (
    SELECT view_id, shown_date AS forecast_date,
        coalesce(max(location_id) FILTER (location_id = detail_location_id), arg_min(location_id, list_index))
            AS location_id
    FROM view_days
    GROUP BY view_id, shown_date
)
SELECT view_id, forecast_time, location_id, temperature_c::DOUBLE AS outside_temp_c,
    (temperature_c + 5)::DOUBLE AS inside_temp_c, 12 AS low_limit_c, 28 AS high_limit_c
FROM shown JOIN latest_hours USING (location_id, forecast_date)
