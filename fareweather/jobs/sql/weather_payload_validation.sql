WITH parsed AS (
    SELECT payload_id, http_status, if(json_valid(body), body, 'null')::JSON AS doc
    FROM weather_payloads
), members AS (
    SELECT
        *,
        doc ->> '$.daily.time[*]' AS days,
        json_type(doc, '$.daily.weather_code[*]') AS code_types,
        [
            json_type(doc, '$.daily.temperature_2m_max[*]'),
            json_type(doc, '$.daily.temperature_2m_min[*]'),
            json_type(doc, '$.daily.temperature_2m_mean[*]'),
            json_type(doc, '$.daily.precipitation_sum[*]'),
            json_type(doc, '$.daily.rain_sum[*]'),
            json_type(doc, '$.daily.snowfall_sum[*]'),
            json_type(doc, '$.daily.wind_speed_10m_max[*]'),
            json_type(doc, '$.daily.wind_gusts_10m_max[*]'),
            json_type(doc, '$.daily.weather_code[*]'),
            json_type(doc, '$.daily.shortwave_radiation_sum[*]')
        ] AS measure_types,
        doc ->> '$.daily.weather_code[*]' AS codes,
        [
            doc ->> '$.daily.temperature_2m_max[*]',
            doc ->> '$.daily.temperature_2m_min[*]',
            doc ->> '$.daily.temperature_2m_mean[*]',
            doc ->> '$.daily.precipitation_sum[*]',
            doc ->> '$.daily.rain_sum[*]',
            doc ->> '$.daily.snowfall_sum[*]',
            doc ->> '$.daily.wind_speed_10m_max[*]',
            doc ->> '$.daily.wind_gusts_10m_max[*]',
            doc ->> '$.daily.shortwave_radiation_sum[*]'
        ] AS measures
    FROM parsed
), judged AS (
    SELECT payload_id, days, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) != 'OBJECT' THEN 'bad_json'
        WHEN len(days) = 0 THEN 'empty'
        WHEN list_min([len(kinds) FOR kinds IN measure_types]) < len(days) THEN 'short_array'
        WHEN list_bool_or([
            day IS NULL OR strftime(try_cast(day AS DATE), '%Y-%m-%d') IS DISTINCT FROM day
            FOR day IN days
        ]) THEN 'bad_value'
        WHEN NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], code_types[:len(days)])
            OR NOT list_has_all(
                ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                flatten([kinds[:len(days)] FOR kinds IN measure_types])
            ) THEN 'bad_value'
        WHEN list_bool_or([
            isinf(try_cast(value AS DOUBLE))
            FOR value IN flatten([numbers[:len(days)] FOR numbers IN measures])
        ]) OR list_bool_or([
            code IS NOT NULL AND try_cast(code AS BIGINT) IS NULL FOR code IN codes[:len(days)]
        ]) THEN 'bad_value'
        WHEN list_unique(days) < len(days) THEN 'repeated_date'
        ELSE 'ok'
    END AS status
    FROM members
)
SELECT payload_id, status, if(status = 'ok', len(days), 0) AS day_count FROM judged
