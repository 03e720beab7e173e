SELECT hour(timezone('UTC', s.fetched_at))::INT AS fetch_hour,
    (forecast_date - timezone('UTC', s.fetched_at)::DATE)::INT AS lead_days,
    count(DISTINCT run_id) AS runs, count(*) AS staged_rows, count(cost) AS priced_rows,
    count(cost) / count(*) AS priced_share, count(*) FILTER (acts AND cost IS NULL) AS lost_action_hours
FROM staged JOIN successes s USING (run_id)
GROUP BY 1, 2
