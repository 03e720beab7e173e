SELECT run_id, location_id, location_name, forecast_date, forecast_hours,
    avg_temp_c::DOUBLE AS avg_temp_c, max_temp_c::DOUBLE AS max_temp_c, heating_hours, ventilation_hours,
    avg_price_eur_mwh::DOUBLE AS avg_price_eur_mwh, rule_cost::DOUBLE AS rule_based_cost_eur,
    full_cost::DOUBLE AS avg_price_cost_eur, savings::DOUBLE AS estimated_savings_eur, weather_risk_level
FROM latest_days
