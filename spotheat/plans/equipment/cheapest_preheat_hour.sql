WITH heating AS (
    SELECT * FROM current_hours WHERE action_needed = 'heating'
),
starts AS (
    SELECT * FROM heating h
    ANTI JOIN heating e ON e.location_id = h.location_id AND e.forecast_time = h.forecast_time - INTERVAL 1 HOUR
)
SELECT s.location_id, s.forecast_time AS start_time, s.price_eur_mwh::DOUBLE AS start_price_eur_mwh,
    i.forecast_time AS preheat_time, i.price_eur_mwh::DOUBLE AS preheat_price_eur_mwh,
    (s.cost - i.cost)::DOUBLE AS gain_eur
FROM starts s
LEFT JOIN (SELECT * FROM current_hours WHERE NOT acts) i
    ON i.location_id = s.location_id
    AND i.forecast_time >= s.forecast_time - INTERVAL 6 HOUR AND i.forecast_time < s.forecast_time
QUALIFY row_number() OVER (PARTITION BY s.location_id, s.forecast_time ORDER BY i.cost, i.forecast_time DESC) = 1
