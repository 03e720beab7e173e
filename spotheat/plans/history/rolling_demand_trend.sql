SELECT d.location_id, d.forecast_date, d.action_hours, d.savings::DOUBLE AS savings_eur,
    d.action_hours - max(e.action_hours) FILTER (e.forecast_date = d.forecast_date - 1) AS change_hours,
    count(*) FILTER (e.forecast_date > d.forecast_date - 7)::INT AS days_7,
    avg(e.action_hours) FILTER (e.forecast_date > d.forecast_date - 7) AS mean_action_hours_7,
    sum(e.savings)::DOUBLE AS savings_to_date_eur
FROM current_days d JOIN current_days e ON e.location_id = d.location_id AND e.forecast_date <= d.forecast_date
GROUP BY 1, 2, 3, 4
