-- uses: weather_payload_validation
WITH usable AS MATERIALIZED (
    FROM weather_payloads JOIN weather_payload_validation USING (payload_id) WHERE status = 'ok'
), elements AS (
    SELECT
        payload_id,
        fetched_at,
        unnest(body ->> '$.daily.time[*]') AS day,
        unnest(body ->> '$.daily.temperature_2m_max[*]') AS temperature_2m_max_c,
        unnest(body ->> '$.daily.temperature_2m_min[*]') AS temperature_2m_min_c,
        unnest(body ->> '$.daily.temperature_2m_mean[*]') AS temperature_2m_mean_c,
        unnest(body ->> '$.daily.precipitation_sum[*]') AS precipitation_sum_mm,
        unnest(body ->> '$.daily.rain_sum[*]') AS rain_sum_mm,
        unnest(body ->> '$.daily.snowfall_sum[*]') AS snowfall_sum_cm,
        unnest(body ->> '$.daily.wind_speed_10m_max[*]') AS wind_speed_10m_max_kmh,
        unnest(body ->> '$.daily.wind_gusts_10m_max[*]') AS wind_gusts_10m_max_kmh,
        unnest(body ->> '$.daily.weather_code[*]') AS code,
        unnest(body ->> '$.daily.shortwave_radiation_sum[*]') AS radiation
    FROM usable
)
SELECT
    payload_id,
    day::DATE AS weather_date,
    try_cast(COLUMNS('_(c|mm|cm|kmh)$') AS DOUBLE),
    try_cast(code AS BIGINT) AS weather_code,
    coalesce(description, 'Unknown') AS weather_description,
    try_cast(radiation AS DOUBLE) AS shortwave_radiation_sum_mj,
    fetched_at AS ingestion_timestamp,
    'open-meteo' AS data_source
FROM elements LEFT JOIN weather_codes ON weather_codes.weather_code = try_cast(code AS BIGINT)
WHERE day IS NOT NULL
