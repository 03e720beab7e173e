WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY forecast_date ORDER BY action_hours DESC, location_name, location_id
    ) AS position
    FROM latest_days
)
SELECT location_id, location_name, forecast_date, strftime(forecast_date, '%d.%m') AS date_label,
    unnest(['Küte', 'Ventilatsioon']) AS activity, unnest([heating_hours, ventilation_hours]) AS hours,
    action_hours AS total_hours, position
FROM ranked
