SELECT location_id, forecast_date, unnest(['Reeglipõhine kulu', 'Sääst']) AS component,
    unnest([rule_cost, savings])::DOUBLE AS eur, full_cost::DOUBLE AS continuous_cost_eur
FROM latest_days
