SELECT * FROM (
    VALUES
        ('staging.load_runs', 6, (SELECT count(*) FROM load_runs)),
        ('staging.weather_hourly_raw', 10, (SELECT count(*) FROM weather_hourly_raw)),
        ('mart.dim_location', 9, (SELECT count(*) FROM dim_location)),
        ('mart.fact_weather_forecast', 7, 0),
        ('mart.hourly_weather_score', 15, 0),
        ('mart.daily_weather_summary', 14, 0),
        ('quality.test_results', 5, 0)
) AS created (table_name, column_count, row_count)
