WITH owners AS (
    SELECT run_id, if(row_number() OVER (ORDER BY fetched_at DESC, run_id DESC) % 2 = 1, 'slow', 'fast') AS owner
    FROM load_runs
    WHERE status = 'running'
),
states AS (
    SELECT run_id, r.fetched_at, owner, c.status, coalesce(ingested.n, 0) AS staged_rows,
        if(owner = 'fast', c.status, r.status) AS status_between,
        coalesce(if(owner = 'fast', ingested.n, taken_over.n), 0) AS staged_rows_between
    FROM load_runs r
    JOIN closed_ledger c USING (run_id)
    LEFT JOIN owners USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS n FROM weather_hourly_raw GROUP BY run_id) taken_over USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS n FROM ingested_staging GROUP BY run_id) ingested USING (run_id)
)
SELECT run_id, owner, status_between, staged_rows_between,
    run_id IS NOT DISTINCT FROM
        (SELECT arg_max(run_id, (fetched_at, run_id)) FROM states WHERE status_between = 'success')
        AS is_latest_between,
    status, staged_rows,
    run_id IS NOT DISTINCT FROM (SELECT arg_max(run_id, (fetched_at, run_id)) FROM states WHERE status = 'success')
        AS is_latest
FROM states
