SELECT run_id, location_id, location_name, forecast_time, forecast_date,
    hour(forecast_time)::INT AS forecast_hour, temperature_c::DOUBLE AS temperature_c,
    price_eur_mwh::DOUBLE AS price_eur_mwh, (price_eur_mwh * 0.001)::DOUBLE AS price_eur_kwh,
    score AS temperature_score, score AS combined_score, suitability_label, main_reason,
    (temperature_c + 5)::DOUBLE AS estimated_inside_temp_c, action_needed
FROM latest_hours JOIN wording USING (action_needed)
