SELECT run_id, to_timestamp(epoch_second) AS price_time, price::DOUBLE AS price_eur_mwh
FROM price_points
