WITH means AS (
    SELECT run_id, forecast_time, avg(price) AS mean_price
    FROM local_instants i
    JOIN price_points p ON p.epoch_second >= i.epoch_second AND p.epoch_second < i.epoch_second + 3600
    GROUP BY run_id, forecast_time
)
SELECT run_id, location_id, forecast_date, count(*)::INT AS action_hours,
    sum(cost)::DOUBLE AS staged_cost_eur, sum(mean_price * 0.005) AS mean_cost_eur
FROM usable JOIN means USING (run_id, forecast_time)
WHERE acts
GROUP BY run_id, location_id, forecast_date
