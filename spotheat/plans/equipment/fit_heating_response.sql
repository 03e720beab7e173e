WITH points AS (
    SELECT location_id, avg(temperature_c) AS x, 5 * count(*) FILTER (temperature_c < 7) AS y
    FROM current_hours
    WHERE abs(temperature_c) <= 50
    GROUP BY location_id, forecast_date
    HAVING count(*) >= 20
)
SELECT location_id, count(*) AS days, covar_pop(x, y) / var_pop(x) AS slope_kwh_per_c,
    avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) AS intercept_kwh,
    CASE WHEN min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM points
GROUP BY location_id
HAVING count(*) >= 5 AND min(x) < max(x)
