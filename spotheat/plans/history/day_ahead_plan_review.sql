WITH planned AS (
    SELECT location_id, forecast_time, acts, cost
    FROM usable JOIN successes s USING (run_id)
    WHERE timezone('Europe/Tallinn', s.fetched_at)::DATE < forecast_date
    QUALIFY age = min(age) OVER (PARTITION BY location_id, forecast_time)
)
SELECT location_id, forecast_date, count(*)::INT AS compared_hours,
    count_if(f.acts AND NOT p.acts)::INT AS missed_hours, count_if(p.acts AND NOT f.acts)::INT AS needless_hours,
    sum(if(p.acts, p.cost, 0))::DOUBLE AS planned_cost_eur, sum(if(f.acts, f.cost, 0))::DOUBLE AS final_cost_eur
FROM current_hours f JOIN planned p USING (location_id, forecast_time)
GROUP BY location_id, forecast_date
