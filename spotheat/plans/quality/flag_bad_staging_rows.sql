SELECT run_id, location_id, forecast_time, temperature_c::DOUBLE AS temperature_c,
    concat_ws(',',
        if(run_id IN (SELECT run_id FROM load_runs), NULL, 'unknown_run'),
        if(is_known, NULL, 'unknown_location'),
        if(latitude BETWEEN 57 AND 60 AND longitude BETWEEN 21 AND 29, NULL, 'bad_coordinates'),
        if(temperature_c IS NULL, 'null_temperature', NULL),
        if(abs(temperature_c) > 50, 'implausible_temperature', NULL)
    ) AS reasons,
    price_eur_mwh IS NOT NULL AND (NOT is_known OR temperature_c IS NULL) AS blocks_scoring
FROM (SELECT *, location_id IN (SELECT location_id FROM dim_location) AS is_known FROM weather_hourly_raw)
WHERE reasons <> ''
