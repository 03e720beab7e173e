WITH offered AS (
    SELECT location_id, location_name,
        row_number() OVER (ORDER BY display_order NULLS LAST, location_name, location_id)::INT AS position
    FROM dim_location SEMI JOIN latest_hours USING (location_id)
)
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY list_index)::INT AS position,
    location_id, location_name, false AS is_fallback
FROM (SELECT DISTINCT view_id, list_index, location_id, location_name FROM view_days)
UNION ALL
SELECT view_id, position, location_id, location_name, true
FROM dashboard_views ANTI JOIN view_days USING (view_id) JOIN offered ON position <= 5
