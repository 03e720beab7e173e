SELECT response_id, run_id, location_id, verdict,
    CASE WHEN verdict = 'missing_keys' THEN
        concat_ws(', ', if(time_type IS NULL, 'time', NULL), if(temperature_type IS NULL, 'temperature_2m', NULL))
    END AS missing_keys,
    CASE WHEN verdict = 'ok' THEN len(times)::INT END AS hour_count
FROM validated_responses
