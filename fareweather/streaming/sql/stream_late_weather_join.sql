-- uses: stg_trips, stream_weather_ingest
SELECT
    unique_key, trip_date, round(trip_seconds / 60, 2) AS duration_minutes,
    payload_id, precipitation_sum_mm, snowfall_sum_cm,
    if(payload_id IS NULL, NULL, coalesce(category, 'Other')) AS weather_category
FROM stg_trips
LEFT JOIN stream_weather_ingest ON weather_date = trip_date
LEFT JOIN weather_codes USING (weather_code)
