SELECT row_number() OVER (ORDER BY display_order NULLS LAST, location_name, location_id) AS position,
    location_id, location_name, county, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM dim_location
WHERE is_active
