WITH due AS (
    SELECT run_id, forecast_days, locations,
        CASE
            WHEN locations = 0 OR forecast_days NOT BETWEEN 1 AND 16 THEN 'setup'
            WHEN run_id NOT IN (SELECT run_id FROM readable_prices) THEN 'prices'
        END AS early_cause
    FROM load_totals JOIN load_runs USING (run_id)
),
recorded AS (
    SELECT * FROM validated_responses
    QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, location_id, attempt)
),
calls AS (
    SELECT run_id, location_id, display_order, location_name, attempt, response_id, http_status, verdict
    FROM due
    CROSS JOIN location_list
    CROSS JOIN range(1, 4) attempts (attempt)
    LEFT JOIN recorded USING (run_id, location_id, attempt)
    WHERE early_cause IS NULL AND is_active
    QUALIFY attempt <= min(if(verdict NOT IN ('http_error', 'not_json'), attempt, 3))
        OVER (PARTITION BY run_id, location_id)
),
failures AS (
    SELECT run_id, count(DISTINCT location_id) AS failed,
        first(location_id ORDER BY display_order, location_name, location_id) AS failed_location_id,
        first(location_id || ': ' || CASE
            WHEN http_status IS NULL THEN 'TimeoutError: no answer to attempt ' || attempt
            WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            ELSE verdict
        END ORDER BY location_id, attempt DESC) AS fault
    FROM calls ANTI JOIN (SELECT * FROM calls WHERE verdict = 'ok') USING (run_id, location_id)
    GROUP BY run_id
),
counted AS (
    SELECT run_id, count(*) AS made, count(*) - count(http_status) AS raised FROM calls GROUP BY run_id
),
entries AS (
    SELECT run_id, count(*) AS loaded, count(*) - count(price) AS unpriced
    FROM response_entries
    SEMI JOIN calls USING (response_id)
    JOIN local_instants USING (forecast_time)
    LEFT JOIN price_points USING (run_id, epoch_second)
    GROUP BY run_id
)
SELECT run_id, if(early_cause IS NULL AND failed IS NULL, 'success', 'error') AS status,
    coalesce(early_cause, if(failed > 0, 'forecast', NULL)) AS cause,
    coalesce(made, 0) AS forecast_calls, coalesce(raised, 0) AS raised_calls, failed_location_id,
    CASE
        WHEN locations = 0 THEN 'No location is active.'
        WHEN cause = 'setup' THEN format('No forecast has {} days.', forecast_days)
        WHEN cause = 'prices' THEN 'The price service gave no readable answer. ' || CASE
            WHEN http_status IS NULL THEN 'TimeoutError: no answer to attempt 1'
            WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            ELSE 'not_json'
        END
        WHEN cause = 'forecast' THEN format('{} of {} locations have no usable forecast. {}', failed, locations, fault)
        ELSE format(
            'Loaded {} locations: {} rows, {} without a price.', locations, coalesce(loaded, 0), coalesce(unpriced, 0)
        )
    END AS message
FROM due
LEFT JOIN failures USING (run_id)
LEFT JOIN counted USING (run_id)
LEFT JOIN entries USING (run_id)
LEFT JOIN price_responses USING (run_id)
