WITH aged AS (
    SELECT * FROM usable JOIN successes USING (run_id)
)
SELECT location_id, forecast_time,
    CASE
        WHEN o.run_id IS NULL THEN 'added'
        WHEN n.run_id IS NULL THEN 'removed'
        WHEN o.action_needed <> n.action_needed THEN 'action_changed'
        ELSE 'value_changed'
    END AS outcome,
    o.temperature_c::DOUBLE AS old_temperature_c, n.temperature_c::DOUBLE AS new_temperature_c,
    o.price_eur_mwh::DOUBLE AS old_price_eur_mwh, n.price_eur_mwh::DOUBLE AS new_price_eur_mwh,
    o.action_needed AS old_action, n.action_needed AS new_action
FROM (SELECT * FROM aged WHERE age = 2) o
FULL JOIN (SELECT * FROM aged WHERE age = 1) n USING (location_id, forecast_time)
WHERE o.temperature_c IS DISTINCT FROM n.temperature_c OR o.price_eur_mwh IS DISTINCT FROM n.price_eur_mwh
