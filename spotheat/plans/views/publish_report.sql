WITH shown AS (
    SELECT view_id, shown_date AS forecast_date, count(*) FILTER (forecast_date = shown_date) AS compared,
        coalesce(max(location_id) FILTER (location_id = detail_location_id), arg_min(location_id, list_index))
            AS location_id
    FROM view_days
    GROUP BY view_id, shown_date
),
named AS (
    SELECT view_id, string_agg(location_name, ', ' ORDER BY list_index) AS compared_label
    FROM (SELECT DISTINCT view_id, list_index, location_name FROM view_days)
    GROUP BY view_id
)
SELECT view_id, r.run_id, r.fetched_at, r.message,
    l.location_name || ', ' || strftime(forecast_date, '%d.%m.%Y') AS view_label, compared_label,
    if(d.forecast_hours IS NULL, 0, 3) AS card_rows, coalesce(compared, 0)::INT AS comparison_rows,
    coalesce(d.forecast_hours, 0) AS detail_rows,
    (
        SELECT 'Andmekvaliteedi kontrollid' || if(count(*) = 0, '', ' (' || count(*) || ' probleemset testi)')
        FROM check_counts WHERE failed_rows > 0
    ) AS quality_label
FROM dashboard_views
LEFT JOIN shown USING (view_id)
LEFT JOIN named USING (view_id)
LEFT JOIN dim_location l USING (location_id)
LEFT JOIN latest_days d USING (location_id, forecast_date)
LEFT JOIN (SELECT * FROM load_runs WHERE run_id IN (SELECT run_id FROM successes WHERE age = 1)) r ON true
