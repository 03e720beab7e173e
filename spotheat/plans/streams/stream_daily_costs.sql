SELECT run_id, if(length(county) > 0, county, 'Täpsustamata') AS county, forecast_date,
    count(*) AS forecast_hours, count(*) FILTER (temperature_c < 7) AS heating_hours,
    count(*) FILTER (temperature_c > 23) AS ventilation_hours,
    sum(if(acts, cost, 0))::DOUBLE AS rule_based_cost_eur, sum(cost)::DOUBLE AS continuous_cost_eur
FROM usable JOIN dim_location USING (location_id)
GROUP BY 1, 2, 3
