SELECT run_id, fetched_at, forecast_days, message, problem_checks
FROM (SELECT count(*) AS problem_checks FROM check_counts WHERE failed_rows > 0)
LEFT JOIN (SELECT * FROM load_runs WHERE run_id IN (SELECT run_id FROM successes WHERE age = 1)) ON true
