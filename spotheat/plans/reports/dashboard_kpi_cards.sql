SELECT location_id, location_name, forecast_date, heating_hours, ventilation_hours, action_hours,
    action_hours > 0 AS needs_action,
    (avg_price_eur_mwh * 0.001)::DOUBLE AS avg_price_eur_kwh,
    action_price_sum / nullif(action_hours, 0) / 1000 AS avg_action_price_eur_kwh,
    coalesce(
        (((action_price_sum * 100)::BIGINT + sign(action_price_sum) * 5 * action_hours)
            // nullif(10 * action_hours, 0) * 0.0001)::VARCHAR || ' €/kWh',
        'Vajadus puudub'
    ) AS action_price_text,
    rule_cost::DOUBLE AS rule_based_cost_eur, full_cost::DOUBLE AS continuous_cost_eur,
    savings::DOUBLE AS savings_eur
FROM latest_days
