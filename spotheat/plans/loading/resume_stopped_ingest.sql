SELECT run_id, status, count(*) AS staged_rows, count(DISTINCT location_id) AS locations,
    count(*) - count(price_eur_mwh) AS unpriced_rows, sum(temperature_c)::DOUBLE AS temperature_sum
FROM ingested_staging LEFT JOIN closed_ledger USING (run_id)
GROUP BY run_id, status
