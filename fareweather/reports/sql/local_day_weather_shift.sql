-- uses: stg_trips, stg_weather
WITH dated AS (
    SELECT *, timezone('US/Central', timezone('UTC', trip_start_timestamp))::DATE AS local_date
    FROM stg_trips
    WHERE trip_date IS NOT NULL
), categories AS (
    SELECT weather_date, min(weather_category) AS category FROM stg_weather GROUP BY ALL
)
SELECT
    by_utc.category AS utc_category, by_local.category AS local_category, count(*) AS trip_count,
    count(*) FILTER (local_date != trip_date) AS shifted_trips,
    avg(trip_seconds / 60) AS avg_duration_minutes
FROM dated
LEFT JOIN categories by_utc ON by_utc.weather_date = trip_date
LEFT JOIN categories by_local ON by_local.weather_date = local_date
GROUP BY ALL
