WITH opened AS (
    SELECT view_id, view_date, detail_location_id AS location_id,
        (SELECT arg_min(run_id, age) FROM successes WHERE fetched_at <= opened_at) AS run_id
    FROM dashboard_views
)
SELECT view_id, run_id, forecast_date, action_hours, rule_cost::DOUBLE AS rule_based_cost_eur,
    full_cost::DOUBLE AS continuous_cost_eur
FROM opened
LEFT JOIN (SELECT * FROM run_days SEMI JOIN dim_location USING (location_id)) USING (run_id, location_id)
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY if(forecast_date = view_date, 0, 1), forecast_date) = 1
