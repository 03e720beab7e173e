SELECT to_timestamp(epoch_us(received_at) // 600000000 * 600) AS window_start, count(*) AS responses,
    count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (verdict = 'not_json') AS garbled, count(*) FILTER (attempt > 1) AS retries
FROM validated_responses
GROUP BY 1
