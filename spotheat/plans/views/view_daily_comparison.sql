SELECT view_id, location_id, forecast_date, action_hours, rule_cost::DOUBLE AS rule_based_cost_eur,
    full_cost::DOUBLE AS continuous_cost_eur, savings::DOUBLE AS savings_eur,
    row_number() OVER (PARTITION BY view_id ORDER BY action_hours DESC, location_id)::INT AS position
FROM view_days
WHERE forecast_date = shown_date
