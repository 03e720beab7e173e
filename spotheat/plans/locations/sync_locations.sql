SELECT location_id, location_name,
    if(length(country) > 0, country, 'Eesti') AS country,
    if(length(county) > 0, county, 'Täpsustamata') AS county,
    if(length(location_type) > 0, location_type, 'asula') AS location_type,
    latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    ifnull(display_order, 999) AS display_order,
    is_listed AND is_active AS is_active
FROM (SELECT *, true AS is_listed FROM location_list UNION ALL SELECT *, false FROM dim_location)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY is_listed DESC) = 1
