SELECT * FROM synced_daily_mart
