WITH versions AS (
    SELECT location_id, forecast_time, temperature_c, action_needed,
        epoch_us(forecast_time) - epoch_us(timezone('Europe/Tallinn', s.fetched_at)) AS lead_us,
        age = min(age) OVER (PARTITION BY location_id, forecast_time) AS is_final
    FROM staged JOIN successes s USING (run_id)
    WHERE abs(temperature_c) <= 50
)
SELECT (floor(e.lead_us / 21600000000) * 6)::INT AS lead_hours, count(*) AS pairs,
    avg(e.temperature_c - f.temperature_c) AS bias_c,
    avg(abs(e.temperature_c - f.temperature_c)) AS mae_c,
    sqrt(avg((e.temperature_c - f.temperature_c) ** 2)) AS rmse_c,
    count(*) FILTER (e.action_needed <> f.action_needed) AS action_flips
FROM versions e JOIN versions f USING (location_id, forecast_time)
WHERE f.is_final AND NOT e.is_final
GROUP BY 1
