WITH compared AS (
    SELECT location_id, s.location_name IS NULL AS is_new, l.location_name IS NULL AS is_unlisted,
        concat_ws(',',
            if(s.location_name IS DISTINCT FROM l.location_name, 'location_name', NULL),
            if(s.country IS DISTINCT FROM l.country, 'country', NULL),
            if(s.county IS DISTINCT FROM l.county, 'county', NULL),
            if(s.location_type IS DISTINCT FROM l.location_type, 'location_type', NULL),
            if(s.latitude IS DISTINCT FROM l.latitude, 'latitude', NULL),
            if(s.longitude IS DISTINCT FROM l.longitude, 'longitude', NULL),
            if(s.display_order IS DISTINCT FROM l.display_order, 'display_order', NULL),
            if(s.is_active IS DISTINCT FROM l.is_active, 'is_active', NULL)
        ) AS differing
    FROM dim_location s FULL JOIN location_list l USING (location_id)
)
SELECT location_id,
    CASE WHEN is_new THEN 'new' WHEN is_unlisted THEN 'unlisted' WHEN differing = '' THEN 'same'
        ELSE 'changed' END AS outcome,
    if(is_new OR is_unlisted, NULL, nullif(differing, '')) AS changed_columns,
    (SELECT count(*) FROM weather_hourly_raw w WHERE w.location_id = c.location_id) AS staged_rows
FROM compared c
