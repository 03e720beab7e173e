SELECT run_id, location_id, forecast_time, forecast_date, temperature_c::DOUBLE AS temperature_c,
    price_eur_mwh::DOUBLE AS price_eur_mwh, fetched_at
FROM staged SEMI JOIN dim_location USING (location_id)
WHERE cost IS NOT NULL
