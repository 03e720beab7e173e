WITH last_loads AS (
    SELECT location_id, arg_min(run_id, age) AS last_run_id, max(s.fetched_at) AS last_fetched_at
    FROM weather_hourly_raw JOIN successes s USING (run_id)
    GROUP BY location_id
)
SELECT location_id, location_name, county, last_run_id, last_fetched_at
FROM dim_location ANTI JOIN latest_staged USING (location_id) LEFT JOIN last_loads USING (location_id)
WHERE is_active
