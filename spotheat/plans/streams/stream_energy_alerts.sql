WITH demand AS (
    SELECT run_id, age, location_id, forecast_date, count(*)::INT AS n, max(price_eur_mwh) AS dearest
    FROM usable JOIN successes USING (run_id)
    WHERE acts
    GROUP BY run_id, age, location_id, forecast_date
)
SELECT location_id, forecast_date, kind, arg_max(run_id, age) AS first_run_id, arg_max(n, age) AS action_hours,
    arg_max(dearest, age)::DOUBLE AS max_price_eur_mwh, count(*) AS runs
FROM (
    SELECT *, 'high_demand' AS kind FROM demand WHERE n >= 12
    UNION ALL
    SELECT *, 'high_price' FROM demand WHERE dearest >= 100
)
GROUP BY location_id, forecast_date, kind
