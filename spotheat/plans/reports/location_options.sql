SELECT location_id, location_name, display_order,
    row_number() OVER (ORDER BY display_order NULLS LAST, location_name, location_id) AS position
FROM dim_location SEMI JOIN latest_hours USING (location_id)
