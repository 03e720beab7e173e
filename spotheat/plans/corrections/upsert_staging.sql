SELECT run_id, location_id, location_name, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    forecast_time, temperature_c::DOUBLE AS temperature_c, price_eur_mwh::DOUBLE AS price_eur_mwh,
    fetched_at, source_url,
    if(last_load_seq IS NULL, 'kept', if(first_load_seq IS NULL, 'updated', 'inserted')) AS outcome
FROM corrected_staging
