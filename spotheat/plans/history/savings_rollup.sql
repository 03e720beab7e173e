WITH placed AS (
    SELECT d.*, if(length(county) > 0, county, 'Täpsustamata') AS area, strftime(forecast_date, '%Y-%m') AS span
    FROM current_days d LEFT JOIN dim_location USING (location_id)
)
SELECT coalesce(nullif(concat_ws('_', if(area IS NULL, NULL, 'county'), if(span IS NULL, NULL, 'month')), ''),
        'total') AS level,
    coalesce(area, '*') AS county, coalesce(span, '*') AS month,
    count(DISTINCT location_id) AS locations, count(*) AS location_days,
    (5 * sum(action_hours))::BIGINT AS energy_kwh,
    sum(rule_cost)::DOUBLE AS rule_based_cost_eur, sum(savings)::DOUBLE AS savings_eur
FROM placed
GROUP BY CUBE (area, span)
HAVING count(*) > 0
