WITH distances AS (
    SELECT m.location_id, c.location_id AS nearest_location_id,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(c.latitude - m.latitude) / 2) ** 2
            + cos(radians(m.latitude)) * cos(radians(c.latitude))
                * sin(radians(c.longitude - m.longitude) / 2) ** 2
        )))::BIGINT AS distance_m
    FROM (SELECT * FROM dim_location ANTI JOIN latest_staged USING (location_id) WHERE is_active) m
    LEFT JOIN (SELECT * FROM dim_location SEMI JOIN latest_staged USING (location_id)) c ON true
)
SELECT * FROM distances
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_m, nearest_location_id) = 1
