SELECT * FROM ingested_daily_mart
WHERE run_id = (SELECT arg_max(run_id, (fetched_at, run_id)) FROM closed_ledger WHERE status = 'success')
