SELECT response_id, place::INT AS position, run_id, location_id, forecast_time,
    temperature_c::DOUBLE AS temperature_c
FROM response_entries
