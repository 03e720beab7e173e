WITH curve AS (
    SELECT if(length(county) > 0, county, 'Täpsustamata') AS county, forecast_time, count(*) AS locations,
        5 * count(*) FILTER (temperature_c < 7) AS heating_kwh,
        5 * count(*) FILTER (temperature_c > 23) AS ventilation_kwh,
        sum(if(acts, cost, 0))::DOUBLE AS cost_eur
    FROM current_hours LEFT JOIN dim_location USING (location_id)
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (
    PARTITION BY county, forecast_time::DATE ORDER BY heating_kwh + ventilation_kwh DESC, forecast_time
) = 1 AS is_daily_peak
FROM curve
