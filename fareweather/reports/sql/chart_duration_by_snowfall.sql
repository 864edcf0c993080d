-- uses: trip_weather_joined
SELECT
    snowfall_sum_cm, snowfall_sum_cm > 0 AS is_snowy,
    count(DISTINCT trip_date) AS day_count, count(*) AS trip_count,
    avg(duration_minutes) AS avg_duration_minutes, avg(trip_miles) AS avg_trip_miles
FROM trip_weather_joined
GROUP BY ALL
