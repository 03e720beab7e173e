WITH touched AS (
    SELECT DISTINCT run_id, location_id, forecast_time::DATE AS forecast_date
    FROM accepted_corrections SEMI JOIN dim_location USING (location_id)
),
corrected_days AS (
    SELECT run_id, location_id, forecast_time::DATE AS forecast_date, count(*) AS forecast_hours,
        count(*) FILTER (temperature_c NOT BETWEEN 7 AND 23) AS action_hours,
        round(sum(price_eur_mwh) * 0.005, 2)
            - round(sum(if(temperature_c BETWEEN 7 AND 23, 0, price_eur_mwh)) * 0.005, 2) AS savings
    FROM corrected_staging
    WHERE price_eur_mwh IS NOT NULL AND temperature_c IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, location_id, forecast_date,
    if(b.savings IS NULL, 'inserted', if(a.savings IS NULL, 'deleted', 'replaced')) AS outcome,
    coalesce(a.forecast_hours, 0)::INT AS forecast_hours, coalesce(a.action_hours, 0)::INT AS action_hours,
    b.savings::DOUBLE AS savings_before_eur, a.savings::DOUBLE AS savings_after_eur
FROM touched
LEFT JOIN run_days b USING (run_id, location_id, forecast_date)
LEFT JOIN corrected_days a USING (run_id, location_id, forecast_date)
WHERE a.savings IS NOT NULL OR b.savings IS NOT NULL
