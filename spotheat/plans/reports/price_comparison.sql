SELECT location_id, forecast_date, 'Päeva keskmine' AS kind, (avg_price_eur_mwh * 0.001)::DOUBLE AS eur_kwh,
    if(action_price_sum >= avg_price_eur_mwh * action_hours, 2, 1) AS position
FROM latest_days
UNION ALL
SELECT location_id, forecast_date, 'Reeglipõhised tunnid', action_price_sum / action_hours / 1000,
    if(action_price_sum >= avg_price_eur_mwh * action_hours, 1, 2)
FROM latest_days
WHERE action_hours > 0
