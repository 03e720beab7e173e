SELECT forecast_date, strftime(forecast_date, '%d.%m.%Y') AS date_label, count(DISTINCT location_id) AS locations
FROM latest_hours
GROUP BY forecast_date
