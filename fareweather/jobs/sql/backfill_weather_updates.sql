-- uses: weather_payload_unnest
SELECT weather_payload_unnest.* EXCLUDE (payload_id)
FROM weather_payload_unnest JOIN weather_payloads USING (payload_id)
WHERE job = 'backfill' AND year(weather_date) = 2023
QUALIFY 1 = row_number() OVER (PARTITION BY weather_date ORDER BY fetched_at DESC, payload_id DESC)
