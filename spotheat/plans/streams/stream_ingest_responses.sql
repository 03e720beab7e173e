SELECT run_id, location_id, forecast_time, temperature_c::DOUBLE AS temperature_c,
    price_eur_mwh::DOUBLE AS price_eur_mwh, response_id
FROM loaded_entries
WHERE is_last
