-- uses: weather_payload_unnest
WITH reports AS (
    SELECT
        weather_date, payload_id, ingestion_timestamp AS valid_from,
        struct_pack(*COLUMNS('_(c|mm|cm|kmh|code|mj)$')) AS measures
    FROM weather_payload_unnest
), openings AS (
    SELECT *, row_number() OVER fetched AS nth, count(*) OVER (PARTITION BY weather_date) AS total
    FROM reports
    WINDOW fetched AS (PARTITION BY weather_date ORDER BY valid_from, payload_id)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER fetched
)
SELECT
    weather_date, row_number() OVER versions AS version_no, payload_id, valid_from,
    lead(valid_from) OVER versions AS valid_to,
    coalesce(lead(nth) OVER versions, total + 1) - nth AS report_count,
    measures.*
FROM openings
WINDOW versions AS (PARTITION BY weather_date ORDER BY nth)
