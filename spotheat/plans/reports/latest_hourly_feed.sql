SELECT location_id, location_name, county, display_order, forecast_time, forecast_date,
    hour(forecast_time)::INT AS forecast_hour,
    ['E', 'T', 'K', 'N', 'R', 'L', 'P'][isodow(forecast_date)] || strftime(forecast_date, ' %d.%m')
        AS forecast_date_label,
    temperature_c::DOUBLE AS temperature_c, (temperature_c + 5)::DOUBLE AS estimated_inside_temp_c,
    price_eur_mwh::DOUBLE AS price_eur_mwh, action_needed, score AS combined_score, suitability_label, main_reason
FROM latest_hours JOIN wording USING (action_needed)
