WITH totals AS (
    SELECT run_id,
        (SELECT count(*) FROM loaded_entries e WHERE e.run_id = t.run_id) AS rows_loaded,
        (SELECT count(*) FROM loaded_entries e WHERE e.run_id = t.run_id AND price_eur_mwh IS NULL)
            AS missing_price_rows,
        (SELECT count(*) FROM price_points p WHERE p.run_id = t.run_id) AS price_points
    FROM load_totals t
),
faults AS (
    SELECT run_id, location_id, attempt,
        CASE
            WHEN http_status IS NULL THEN coalesce(payload, 'no answer')
            WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            ELSE coalesce(verdict, 'not_json')
        END AS fault
    FROM (
        SELECT * FROM price_responses ANTI JOIN readable_prices USING (run_id)
        UNION ALL BY NAME
        SELECT * FROM validated_responses ANTI JOIN loaded_responses USING (run_id, location_id)
        WHERE verdict <> 'ok' AND location_id IN (SELECT location_id FROM location_list WHERE is_active)
    )
),
quoted AS (
    SELECT run_id, min(fault) FILTER (location_id IS NULL) AS price_fault,
        first(location_id || ': ' || fault ORDER BY location_id, attempt DESC, fault) AS forecast_fault
    FROM faults
    GROUP BY run_id
)
SELECT run_id, c.fetched_at, c.status, locations, failed_locations, rows_loaded, missing_price_rows,
    t.price_points,
    CASE
        WHEN r.status <> 'running' THEN r.message
        WHEN locations = 0 THEN 'No location is active.'
        WHEN run_id NOT IN (SELECT run_id FROM readable_prices) THEN if(
            forecast_days BETWEEN 1 AND 16,
            concat_ws(' ', 'The price service gave no readable answer.', price_fault),
            format('No forecast has {} days.', forecast_days)
        )
        WHEN failed_locations > 0 THEN concat_ws(
            ' ', format('{} of {} locations have no usable forecast.', failed_locations, locations), forecast_fault
        )
        ELSE format('Loaded {} locations: {} rows, {} without a price.', locations, rows_loaded, missing_price_rows)
    END AS message
FROM closed_ledger c JOIN load_runs r USING (run_id) LEFT JOIN totals t USING (run_id)
LEFT JOIN quoted USING (run_id)
