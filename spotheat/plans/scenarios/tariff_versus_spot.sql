WITH months AS (
    SELECT location_id, strftime(forecast_date, '%Y-%m') AS month, count(*) AS action_hours,
        round(sum(cost), 2) AS at_spot,
        round(sum(tariff_price + coalesce(price_offset, 0)) * 0.005, 2) AS at_tariff
    FROM current_hours
    JOIN tariff ON hour(forecast_time) BETWEEN first_hour AND last_hour
    LEFT JOIN scenario_plans USING (location_id)
    WHERE acts
    GROUP BY 1, 2
)
SELECT location_id, month, action_hours, at_spot::DOUBLE AS spot_cost_eur, at_tariff::DOUBLE AS tariff_cost_eur,
    ['spot', 'equal', 'tariff'][2 + sign(at_spot - at_tariff)] AS cheaper
FROM months
