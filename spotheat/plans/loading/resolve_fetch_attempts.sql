WITH requests AS (
    SELECT run_id, location_id, count(*) AS responses, max(attempt) AS last_attempt,
        count(*) FILTER (verdict IN ('http_error', 'not_json')) AS unreadable
    FROM validated_responses
    GROUP BY run_id, location_id
),
accepted AS (
    SELECT * FROM validated_responses
    WHERE verdict NOT IN ('http_error', 'not_json')
    QUALIFY row_number() OVER (PARTITION BY run_id, location_id ORDER BY attempt, response_id) = 1
)
SELECT run_id, location_id, responses, unreadable, response_id AS accepted_response_id,
    attempt AS accepted_attempt, source_url,
    if(response_id IS NOT NULL, 'fetched', if(last_attempt >= 3, 'gave_up', 'retry')) AS outcome
FROM requests LEFT JOIN accepted USING (run_id, location_id)
