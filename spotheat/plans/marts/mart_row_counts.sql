WITH counts AS (
    SELECT run_id, count(forecast_time) AS staged_rows, count(cost) AS priced_rows,
        count(cost) FILTER (l.country IS NOT NULL) AS fact_rows,
        count(cost) FILTER (l.country IS NOT NULL AND temperature_c IS NOT NULL) AS hourly_rows,
        count(DISTINCT (location_id, forecast_date))
            FILTER (cost IS NOT NULL AND l.country IS NOT NULL AND temperature_c IS NOT NULL) AS daily_rows
    FROM load_runs FULL JOIN staged USING (run_id) LEFT JOIN dim_location l USING (location_id)
    GROUP BY 1
)
SELECT *, sum(daily_rows) OVER ()::BIGINT AS all_daily_rows,
    run_id IN (SELECT run_id FROM successes WHERE age = 1) AS is_latest
FROM counts
