SELECT view_id, forecast_date, row_number() OVER (PARTITION BY view_id ORDER BY forecast_date)::INT AS position,
    strftime(forecast_date, '%d.%m.%Y') AS date_label, count(*) AS locations,
    forecast_date = shown_date AS is_selected
FROM view_days
GROUP BY view_id, forecast_date, shown_date
