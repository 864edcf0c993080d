-- uses: trip_weather_joined
SELECT
    trip_date, count(*) AS trip_count, avg(duration_minutes) AS avg_duration_minutes,
    max(precipitation_sum_mm) AS precipitation_sum_mm, max(snowfall_sum_cm) AS snowfall_sum_cm
FROM trip_weather_joined
GROUP BY trip_date
