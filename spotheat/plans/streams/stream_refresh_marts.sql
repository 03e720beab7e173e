SELECT * FROM synced_daily_mart SEMI JOIN successes USING (run_id)
