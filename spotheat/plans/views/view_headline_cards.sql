WITH shown AS (
    SELECT *,
        ((action_price_sum * 100)::BIGINT + sign(action_price_sum) * 5 * action_hours)
            // nullif(10 * action_hours, 0) * 0.0001 AS action_price
    FROM view_days
    WINDOW chosen AS (PARTITION BY view_id)
    QUALIFY forecast_date = shown_date AND location_id = coalesce(
        max(location_id) FILTER (location_id = detail_location_id) OVER chosen,
        arg_min(location_id, list_index) OVER chosen
    )
)
SELECT view_id, location_id, forecast_date, unnest([1, 2, 3]) AS position,
    unnest(['Tegevustunnid', 'Reeglipõhine keskmine elektrihind', 'Päevane kulu']) AS title,
    unnest([
        action_hours || ' h', coalesce(action_price || ' €/kWh', 'Vajadus puudub'), rule_cost || ' €'
    ]) AS value,
    unnest([
        'Küte ' || heating_hours || ' h, ventilatsioon ' || ventilation_hours || ' h',
        'Päeva keskmine ' || round(avg_price_eur_mwh * 0.001, 4) || ' €/kWh',
        'Pidev ' || full_cost || ' €, sääst ' || savings || ' €'
    ]) AS note
FROM shown
