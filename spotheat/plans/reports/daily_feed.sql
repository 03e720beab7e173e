SELECT location_id, location_name, forecast_date, heating_hours, ventilation_hours,
    avg_price_eur_mwh::DOUBLE AS avg_price_eur_mwh, rule_cost::DOUBLE AS rule_based_cost_eur,
    full_cost::DOUBLE AS avg_price_cost_eur, savings::DOUBLE AS estimated_savings_eur, weather_risk_level
FROM latest_days
