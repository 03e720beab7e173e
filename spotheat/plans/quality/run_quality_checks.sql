SELECT test_name, if(failed_rows > 0, 'failed', 'passed') AS status, failed_rows,
    (SELECT max(fetched_at) FROM load_runs) AS test_run_at, message
FROM check_counts JOIN (
    VALUES
        ('action_and_label_consistent', 'Every label matches its hour''s action.'),
        ('active_locations_have_coordinates', 'Every active location has coordinates within the region served.'),
        ('combined_score_range', 'Every score lies from 0 to 100.'),
        ('dim_location_has_active_rows', 'At least one location is active.'),
        ('forecast_time_not_null', 'Every staged hour has a time.'),
        ('forecast_time_not_stale', 'The forecast reaches into the future.'),
        ('latest_run_has_active_locations', 'The run covers every active location.'),
        ('mart_daily_summary_has_rows', 'The run has daily summaries.'),
        ('mart_hourly_score_has_rows', 'The run has hourly decisions.'),
        ('mart_price_not_null', 'Every fact row has a price.'),
        ('price_coverage_exists', 'Some hour has a price.'),
        ('temperature_reasonable', 'Every staged hour has a temperature from -50 to 50 °C.'),
        ('unique_location_time_per_run', 'No hour is staged twice.'),
        ('weather_raw_has_rows', 'The run has staged hours.')
) AS descriptions (test_name, message) USING (test_name)
