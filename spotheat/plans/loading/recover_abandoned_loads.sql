WITH abandoned AS (
    SELECT run_id, row_number() OVER (ORDER BY fetched_at, run_id) <= count(*) OVER () // 2 AS is_older
    FROM load_runs
    WHERE status = 'running'
)
SELECT run_id, 1 AS hold, if(is_older, 'hourly', 'backfill') AS owner, if(is_older, 'resumed', 'expired') AS ending,
    0::BIGINT AS staged_rows
FROM abandoned
UNION ALL
SELECT run_id, 2, 'hourly', status, coalesce(n, 0)
FROM abandoned
JOIN closed_ledger USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM loaded_entries WHERE is_last GROUP BY run_id) USING (run_id)
