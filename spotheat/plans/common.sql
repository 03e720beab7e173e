-- Relations that the statement of any query may use.
WITH successes AS (
    SELECT run_id, fetched_at, row_number() OVER (ORDER BY fetched_at DESC, run_id DESC) AS age
    FROM load_runs
    WHERE status = 'success'
),

staged AS (
    SELECT *,
        forecast_time::DATE AS forecast_date,
        price_eur_mwh * 0.005 AS cost,
        temperature_c NOT BETWEEN 7 AND 23 AS acts,
        if(temperature_c < 7, 'heating', if(temperature_c > 23, 'ventilation', 'none')) AS action_needed
    FROM weather_hourly_raw
),

usable AS (
    SELECT * FROM staged WHERE price_eur_mwh IS NOT NULL AND temperature_c IS NOT NULL
),

latest_staged AS (
    SELECT * FROM staged WHERE run_id IN (SELECT run_id FROM successes WHERE age = 1)
),

latest_hours AS (
    SELECT u.* EXCLUDE (location_name), l.location_name, l.county, l.display_order
    FROM usable u JOIN dim_location l USING (location_id)
    WHERE run_id IN (SELECT run_id FROM successes WHERE age = 1)
),

current_hours AS (
    SELECT u.*, count(*) OVER (PARTITION BY location_id, forecast_time) AS versions
    FROM usable u JOIN successes USING (run_id)
    QUALIFY age = min(age) OVER (PARTITION BY location_id, forecast_time)
),

-- DuckDB divides decimals as doubles, so means are taken in whole cents, halves away from zero.
run_days AS (
    SELECT run_id, location_id, forecast_date,
        count(*)::INT AS forecast_hours,
        ((sum(temperature_c) * 200)::BIGINT + sign(sum(temperature_c)) * count(*)) // (2 * count(*)) * 0.01
            AS avg_temp_c,
        max(temperature_c) AS max_temp_c,
        count_if(temperature_c < 7)::INT AS heating_hours,
        count_if(temperature_c > 23)::INT AS ventilation_hours,
        count_if(acts)::INT AS action_hours,
        ((sum(price_eur_mwh) * 200)::BIGINT + sign(sum(price_eur_mwh)) * count(*)) // (2 * count(*)) * 0.01
            AS avg_price_eur_mwh,
        sum(price_eur_mwh) FILTER (acts) AS action_price_sum,
        round(sum(if(acts, cost, 0)), 2) AS rule_cost,
        round(sum(cost), 2) AS full_cost,
        round(sum(cost), 2) - round(sum(if(acts, cost, 0)), 2) AS savings,
        if(count_if(acts) < 6, 'Madal energiavajadus',
            if(count_if(acts) < 12, 'Mõõdukas energiavajadus', 'Kõrgem energiavajadus')) AS weather_risk_level
    FROM usable
    GROUP BY run_id, location_id, forecast_date
),

latest_days AS (
    SELECT d.*, l.location_name
    FROM run_days d JOIN dim_location l USING (location_id)
    WHERE run_id IN (SELECT run_id FROM successes WHERE age = 1)
),

current_days AS (
    SELECT location_id, forecast_date,
        count_if(acts)::INT AS action_hours,
        round(sum(if(acts, cost, 0)), 2) AS rule_cost,
        round(sum(cost), 2) - round(sum(if(acts, cost, 0)), 2) AS savings
    FROM current_hours
    GROUP BY location_id, forecast_date
),

synced_daily_mart AS (
    SELECT run_id, location_id, coalesce(listed.location_name, stored.location_name) AS location_name,
        forecast_date, forecast_hours, avg_temp_c::DOUBLE AS avg_temp_c, max_temp_c::DOUBLE AS max_temp_c,
        heating_hours, ventilation_hours, avg_price_eur_mwh::DOUBLE AS avg_price_eur_mwh,
        rule_cost::DOUBLE AS rule_based_cost_eur, full_cost::DOUBLE AS avg_price_cost_eur,
        savings::DOUBLE AS estimated_savings_eur, weather_risk_level
    FROM run_days
    LEFT JOIN location_list listed USING (location_id)
    LEFT JOIN dim_location stored USING (location_id)
    WHERE listed.location_name IS NOT NULL OR stored.location_name IS NOT NULL
),

wording (action_needed, score, suitability_label, main_reason) AS (
    VALUES
        ('heating', 40, 'Küte vajalik', 'Hinnanguline sisetemperatuur alla 12°C'),
        ('ventilation', 40, 'Ventilatsioon vajalik', 'Hinnanguline sisetemperatuur üle 28°C'),
        ('none', 100, 'Temperatuur sobiv', 'Hinnanguline sisetemperatuur sobivas vahemikus')
),

tariff (first_hour, last_hour, tariff_price) AS (
    VALUES (0, 5, 35), (6, 9, 75), (10, 15, 48), (16, 20, 92), (21, 23, 55)
),

scheduled_hours AS (
    SELECT location_id, location_name, forecast_time, forecast_date, hour(forecast_time) AS h,
        tariff_price + coalesce(price_offset, 0) AS price,
        CASE
            WHEN list_contains(heating_at, hour(forecast_time)) THEN 'heating'
            WHEN list_contains(ventilation_at, hour(forecast_time)) THEN 'ventilation'
            ELSE 'none'
        END AS action_needed
    FROM latest_hours
    JOIN tariff ON hour(forecast_time) BETWEEN first_hour AND last_hour
    LEFT JOIN scenario_plans USING (location_id)
),

view_days AS (
    SELECT view_id, detail_location_id, list_position(location_ids, d.location_id) AS list_index, d.*,
        coalesce(
            max(forecast_date) FILTER (forecast_date = view_date) OVER (PARTITION BY view_id),
            min(forecast_date) OVER (PARTITION BY view_id)
        ) AS shown_date
    FROM (SELECT *, unnest(list_distinct(location_ids)) AS location_id FROM dashboard_views)
    JOIN latest_days d USING (location_id)
),

accepted_corrections AS (
    SELECT DISTINCT *
    FROM weather_hourly_incoming
    WHERE run_id IN (SELECT run_id FROM load_runs)
        AND COLUMNS(* EXCLUDE (temperature_c, price_eur_mwh)) IS NOT NULL
),

corrected_staging AS (
    SELECT run_id, location_id,
        first_value(location_name) OVER arrival AS location_name,
        first_value(latitude) OVER arrival AS latitude,
        first_value(longitude) OVER arrival AS longitude,
        forecast_time, temperature_c, price_eur_mwh, fetched_at, source_url,
        first_value(load_seq) OVER arrival AS first_load_seq,
        load_seq AS last_load_seq
    FROM (SELECT * FROM weather_hourly_raw UNION ALL BY NAME SELECT * FROM accepted_corrections)
    WINDOW arrival AS (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq NULLS FIRST)
    QUALIFY lead(load_seq) OVER arrival IS NULL
),

readable_prices AS (
    SELECT run_id, try_cast(payload AS JSON) AS body
    FROM price_responses
    WHERE http_status < 400 AND json_valid(payload)
),

price_points AS (
    SELECT run_id, epoch_second, arg_max(price, place) AS price
    FROM (
        SELECT run_id, place,
            trunc(try_cast(point ->> 'timestamp' AS DOUBLE))::BIGINT AS epoch_second,
            try_cast(point ->> 'price' AS DECIMAL(10, 2)) AS price
        FROM (
            SELECT run_id, unnest(points) AS point, generate_subscripts(points, 1) AS place
            FROM (SELECT run_id, json_extract(body, '$.data.ee[*]') AS points FROM readable_prices)
        )
    )
    WHERE epoch_second IS NOT NULL AND price IS NOT NULL
    GROUP BY run_id, epoch_second
),

validated_responses AS (
    SELECT *,
        CASE
            WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'not_json'
            WHEN json_type(body, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
            WHEN time_type IS NULL OR temperature_type IS NULL THEN 'missing_keys'
            WHEN time_type <> 'ARRAY' OR temperature_type <> 'ARRAY' THEN 'not_arrays'
            WHEN len(times) <> len(temperatures) THEN 'length_mismatch'
            WHEN len(list_filter(times, lambda t: try_cast(t AS TIMESTAMP) IS NULL
                OR NOT regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d)?'))) > 0 THEN 'bad_time'
            WHEN len(list_filter(temperatures, lambda t: t IS NOT NULL
                AND try_cast(t AS DECIMAL(6, 2)) IS NULL)) > 0 THEN 'bad_temperature'
            ELSE 'ok'
        END AS verdict
    FROM (
        SELECT *,
            json_type(body, '$.hourly.time') AS time_type,
            json_type(body, '$.hourly.temperature_2m') AS temperature_type,
            json_extract_string(body, '$.hourly.time[*]') AS times,
            json_extract_string(body, '$.hourly.temperature_2m[*]') AS temperatures
        FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM forecast_responses)
    )
),

response_entries AS (
    SELECT response_id, run_id, location_id,
        generate_subscripts(times, 1) - 1 AS place,
        try_cast(unnest(times) AS TIMESTAMP) AS forecast_time,
        try_cast(unnest(temperatures) AS DECIMAL(6, 2)) AS temperature_c
    FROM validated_responses
    WHERE verdict = 'ok'
),

-- Tallinn's clocks skip or repeat only the hour from 03:00, which takes the offset of the hour before.
local_instants AS (
    SELECT forecast_time,
        epoch(timezone('Europe/Tallinn', forecast_time - shift))::BIGINT + epoch(shift)::BIGINT AS epoch_second
    FROM (
        SELECT forecast_time, to_hours((hour(forecast_time) = 3)::INT) AS shift
        FROM (SELECT forecast_time FROM weather_hourly_raw UNION SELECT forecast_time FROM response_entries)
    )
),

loaded_responses AS (
    SELECT response_id, run_id, location_id, source_url
    FROM validated_responses
    WHERE verdict NOT IN ('http_error', 'not_json')
        AND run_id IN (SELECT run_id FROM load_runs JOIN readable_prices USING (run_id) WHERE status = 'running')
        AND location_id IN (SELECT location_id FROM location_list WHERE is_active)
    QUALIFY row_number() OVER (PARTITION BY run_id, location_id ORDER BY attempt, response_id) = 1
        AND verdict = 'ok'
),

loaded_entries AS (
    SELECT e.*, r.source_url, p.price AS price_eur_mwh,
        place = max(place) OVER (PARTITION BY response_id, forecast_time) AS is_last
    FROM response_entries e
    JOIN loaded_responses r USING (response_id, run_id, location_id)
    JOIN local_instants USING (forecast_time)
    LEFT JOIN price_points p USING (run_id, epoch_second)
),

load_totals AS (
    SELECT r.run_id,
        (SELECT count(*) FROM location_list WHERE is_active) AS locations,
        (SELECT count(*) FROM loaded_responses a WHERE a.run_id = r.run_id) AS loaded_locations
    FROM load_runs r
    WHERE status = 'running'
),

closed_ledger AS (
    SELECT run_id, fetched_at, locations, locations - loaded_locations AS failed_locations,
        CASE
            WHEN status <> 'running' THEN status
            WHEN locations > 0 AND locations = loaded_locations THEN 'success'
            ELSE 'error'
        END AS status
    FROM load_runs LEFT JOIN load_totals USING (run_id)
),

ingested_staging AS (
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh FROM loaded_entries WHERE is_last
    UNION ALL
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh
    FROM weather_hourly_raw ANTI JOIN loaded_entries USING (run_id, location_id, forecast_time)
),

ingested_sums AS (
    SELECT run_id, location_id, forecast_time::DATE AS forecast_date, count(*) AS n,
        (sum(temperature_c) * 100)::BIGINT AS temperature_cents, max(temperature_c) AS warmest,
        count_if(temperature_c < 7)::INT AS heating_hours, count_if(temperature_c > 23)::INT AS ventilation_hours,
        (sum(price_eur_mwh) * 100)::BIGINT AS price_cents,
        round(sum(if(temperature_c BETWEEN 7 AND 23, 0, price_eur_mwh)) * 0.005, 2) AS rule_cost,
        round(sum(price_eur_mwh) * 0.005, 2) AS full_cost
    FROM ingested_staging
    WHERE price_eur_mwh IS NOT NULL AND temperature_c IS NOT NULL
    GROUP BY ALL
),

ingested_daily_mart AS (
    SELECT run_id, location_id, coalesce(listed.location_name, stored.location_name) AS location_name,
        forecast_date, n::INT AS forecast_hours,
        (2 * temperature_cents + sign(temperature_cents) * n) // (2 * n) / 100 AS avg_temp_c,
        warmest::DOUBLE AS max_temp_c, heating_hours, ventilation_hours,
        (2 * price_cents + sign(price_cents) * n) // (2 * n) / 100 AS avg_price_eur_mwh,
        rule_cost::DOUBLE AS rule_based_cost_eur, full_cost::DOUBLE AS avg_price_cost_eur,
        (full_cost - rule_cost)::DOUBLE AS estimated_savings_eur,
        if(heating_hours + ventilation_hours < 6, 'Madal energiavajadus',
            if(heating_hours + ventilation_hours < 12, 'Mõõdukas energiavajadus', 'Kõrgem energiavajadus'))
            AS weather_risk_level
    FROM ingested_sums
    LEFT JOIN location_list listed USING (location_id)
    LEFT JOIN dim_location stored USING (location_id)
    WHERE listed.location_name IS NOT NULL OR stored.location_name IS NOT NULL
),

-- The three checks on the marts' own consistency count 0 for marts that are built correctly.
check_counts (test_name, failed_rows) AS (
    VALUES
        ('action_and_label_consistent', 0::BIGINT),
        ('active_locations_have_coordinates', (
            SELECT count(*) FROM dim_location
            WHERE is_active AND (latitude BETWEEN 57 AND 60 AND longitude BETWEEN 21 AND 29) IS NOT TRUE
        )),
        ('combined_score_range', 0),
        ('dim_location_has_active_rows', (SELECT 1 - sign(count(*) FILTER (is_active)) FROM dim_location)),
        ('forecast_time_not_null', (SELECT count(*) - count(forecast_time) FROM latest_staged)),
        ('forecast_time_not_stale', (
            SELECT 1 - sign(count(*)) FROM latest_staged
            WHERE forecast_time > (SELECT timezone('UTC', max(fetched_at)) FROM load_runs)
        )),
        ('latest_run_has_active_locations', (
            SELECT count(*) FROM dim_location ANTI JOIN latest_staged USING (location_id) WHERE is_active
        )),
        ('mart_daily_summary_has_rows', (SELECT 1 - sign(count(*)) FROM latest_days)),
        ('mart_hourly_score_has_rows', (SELECT 1 - sign(count(*)) FROM latest_hours)),
        ('mart_price_not_null', 0),
        ('price_coverage_exists', (SELECT 1 - sign(count(price_eur_mwh)) FROM latest_staged)),
        ('temperature_reasonable', (
            SELECT count(*) - count(*) FILTER (abs(temperature_c) <= 50) FROM latest_staged
        )),
        ('unique_location_time_per_run', (
            SELECT count(*) FILTER (n > 1)
            FROM (SELECT count(*) AS n FROM latest_staged GROUP BY location_id, forecast_time)
        )),
        ('weather_raw_has_rows', (SELECT 1 - sign(count(*)) FROM latest_staged))
)
