SELECT location_id, forecast_time, run_id, temperature_c::DOUBLE AS temperature_c,
    price_eur_mwh::DOUBLE AS price_eur_mwh, action_needed, versions
FROM current_hours
