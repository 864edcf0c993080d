-- uses: trip_weather_joined
SELECT
    weather_category, count(DISTINCT trip_date) AS day_count, count(*) AS trip_count,
    avg(duration_minutes) AS avg_duration_minutes
FROM trip_weather_joined
GROUP BY ALL
