SELECT s.run_id, location_id, forecast_date,
    count(l.price)::INT AS priced_hours_local, count(u.price)::INT AS priced_hours_utc,
    round(coalesce(sum(l.price) FILTER (acts), 0) * 0.005, 2)::DOUBLE AS rule_cost_local_eur,
    round(coalesce(sum(u.price) FILTER (acts), 0) * 0.005, 2)::DOUBLE AS rule_cost_utc_eur
FROM staged s
JOIN local_instants i USING (forecast_time)
LEFT JOIN price_points l ON l.run_id = s.run_id AND l.epoch_second = i.epoch_second
LEFT JOIN price_points u ON u.run_id = s.run_id AND u.epoch_second = epoch(forecast_time)
WHERE temperature_c IS NOT NULL
GROUP BY 1, 2, 3
