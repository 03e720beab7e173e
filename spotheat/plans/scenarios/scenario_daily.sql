SELECT location_id, location_name, forecast_date,
    count_if(action_needed = 'heating')::INT AS heating_hours,
    count_if(action_needed = 'ventilation')::INT AS ventilation_hours,
    ((sum(price) * 200)::BIGINT + sign(sum(price)) * count(*)) // (2 * count(*)) / 100 AS avg_price_eur_mwh,
    round(sum(if(action_needed = 'none', 0, price)) * 0.005, 2)::DOUBLE AS rule_based_cost_eur,
    round(sum(price) * 0.005, 2)::DOUBLE AS avg_price_cost_eur,
    round(sum(if(action_needed = 'none', price, 0)) * 0.005, 2)::DOUBLE AS estimated_savings_eur,
    if(count_if(action_needed <> 'none') < 6, 'Madal energiavajadus',
        if(count_if(action_needed <> 'none') < 12, 'Mõõdukas energiavajadus', 'Kõrgem energiavajadus'))
        AS weather_risk_level
FROM scheduled_hours
GROUP BY location_id, location_name, forecast_date
