SELECT 'runs' AS section, row_number() OVER (ORDER BY fetched_at DESC, run_id DESC) AS position,
    run_id AS item, status AS label, message AS note, forecast_days::BIGINT AS amount, fetched_at
FROM load_runs
QUALIFY position <= 5
UNION ALL BY NAME
SELECT 'locations' AS section,
    row_number() OVER (ORDER BY display_order NULLS LAST, location_name, location_id) AS position,
    location_id AS item, location_name AS label, county AS note,
    latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM dim_location
WHERE is_active
UNION ALL BY NAME
SELECT 'checks' AS section, row_number() OVER (ORDER BY test_name) AS position, test_name AS item,
    if(failed_rows > 0, 'failed', 'passed') AS label, failed_rows AS amount
FROM check_counts
