WITH priced_days AS (
    SELECT location_id, forecast_date, list_sort(list(price_eur_mwh))[1:count_if(acts)::INT] AS cheapest
    FROM current_hours
    GROUP BY location_id, forecast_date
)
SELECT location_id, forecast_date, action_hours, rule_cost::DOUBLE AS rule_based_cost_eur,
    round(list_sum(cheapest) * 0.005, 2)::DOUBLE AS cheapest_cost_eur,
    (rule_cost - round(list_sum(cheapest) * 0.005, 2))::DOUBLE AS shift_savings_eur,
    cheapest[-1]::DOUBLE AS cutoff_price_eur_mwh
FROM current_days JOIN priced_days USING (location_id, forecast_date)
WHERE action_hours > 0
