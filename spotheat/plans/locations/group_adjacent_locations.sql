WITH RECURSIVE neighbours AS (
    SELECT a.location_id, b.location_id AS other_id
    FROM location_list a JOIN location_list b
        ON abs(a.latitude - b.latitude) <= 0.001 AND abs(a.longitude - b.longitude) <= 0.002
    WHERE a.is_active AND b.is_active
),
reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.location_id, n.other_id FROM reachable r JOIN neighbours n ON n.location_id = r.other_id
)
SELECT location_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY location_id
