WITH anchored AS (
    -- Along an unbroken series, the time less the row's number in hours stays the same.
    SELECT *,
        forecast_time - to_hours(row_number() OVER (PARTITION BY location_id, action_needed ORDER BY forecast_time))
            AS anchor
    FROM current_hours
    WHERE acts
)
SELECT location_id, min(forecast_time) AS start_time, max(forecast_time) + INTERVAL 1 HOUR AS end_time,
    action_needed, count(*) AS hours, min(temperature_c)::DOUBLE AS min_temp_c,
    max(temperature_c)::DOUBLE AS max_temp_c, sum(cost)::DOUBLE AS cost_eur
FROM anchored
GROUP BY location_id, action_needed, anchor
