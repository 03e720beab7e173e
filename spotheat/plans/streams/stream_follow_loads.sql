WITH built AS (
    SELECT run_id, if(r.status = 'success', 1, 2) AS built_in
    FROM load_runs r JOIN closed_ledger c USING (run_id)
    WHERE c.status = 'success'
),
hour_totals AS (
    SELECT run_id, count(*) AS facts, count(temperature_c) AS scored
    FROM ingested_staging SEMI JOIN built USING (run_id)
    WHERE price_eur_mwh IS NOT NULL
        AND location_id IN (SELECT location_id FROM location_list UNION SELECT location_id FROM dim_location)
    GROUP BY run_id
),
day_totals AS (
    SELECT run_id, count(*) AS summed, sum(estimated_savings_eur::DECIMAL(18, 2)) AS savings
    FROM ingested_daily_mart SEMI JOIN built USING (run_id)
    GROUP BY run_id
)
SELECT run_id, status, built_in, coalesce(facts, 0) AS fact_rows, coalesce(scored, 0) AS hourly_rows,
    coalesce(summed, 0) AS daily_rows, coalesce(savings, 0)::DOUBLE AS savings_eur
FROM closed_ledger
LEFT JOIN built USING (run_id)
LEFT JOIN hour_totals USING (run_id)
LEFT JOIN day_totals USING (run_id)
