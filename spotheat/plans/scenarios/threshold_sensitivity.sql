SELECT gain_c, low_c, high_c, strftime(forecast_date, '%Y-%m') AS month, count(*) AS hours,
    count(*) FILTER (temperature_c + gain_c < low_c) AS heating_hours,
    count(*) FILTER (temperature_c + gain_c > high_c) AS ventilation_hours,
    sum(if(temperature_c + gain_c BETWEEN low_c AND high_c, 0, cost))::DOUBLE AS rule_based_cost_eur,
    sum(if(temperature_c + gain_c BETWEEN low_c AND high_c, cost, 0))::DOUBLE AS savings_eur
FROM current_hours, unnest([3, 5, 7]) g (gain_c), unnest([10, 12, 14]) l (low_c), unnest([26, 28, 30]) h (high_c)
GROUP BY 1, 2, 3, 4
