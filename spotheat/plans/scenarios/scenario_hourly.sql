WITH overlaid AS (
    SELECT *,
        CASE action_needed
            WHEN 'heating' THEN 5 + h % 2
            WHEN 'ventilation' THEN 24 + h % 2
            ELSE least(17.6, 16 + 0.4 * abs(h - 12))
        END AS outside
    FROM scheduled_hours
)
SELECT location_id, forecast_time, outside::DOUBLE AS temperature_c,
    (outside + 5)::DOUBLE AS estimated_inside_temp_c, price::DOUBLE AS price_eur_mwh, action_needed,
    score AS combined_score, suitability_label, main_reason
FROM overlaid JOIN wording USING (action_needed)
