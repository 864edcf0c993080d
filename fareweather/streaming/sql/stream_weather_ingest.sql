-- uses: weather_payload_unnest
SELECT * EXCLUDE (payload_id), payload_id
FROM weather_payload_unnest
QUALIFY 1 = row_number() OVER (
    PARTITION BY weather_date ORDER BY ingestion_timestamp DESC, payload_id DESC
)
