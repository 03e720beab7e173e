SELECT forecast_date,
    row_number() OVER (PARTITION BY forecast_date ORDER BY savings DESC, location_name, location_id) AS position,
    location_id, location_name, strftime(forecast_date, '%d.%m.%Y') AS date_label,
    action_hours, heating_hours, ventilation_hours, rule_cost::DOUBLE AS rule_based_cost_eur,
    savings::DOUBLE AS savings_eur, full_cost::DOUBLE AS continuous_cost_eur,
    (avg_price_eur_mwh * 0.001)::DOUBLE AS avg_price_eur_kwh, weather_risk_level
FROM latest_days
