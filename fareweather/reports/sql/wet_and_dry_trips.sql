-- uses: trip_weather_joined
SELECT *, precipitation_sum_mm > 0 AS wet FROM trip_weather_joined
WHERE precipitation_sum_mm IS NOT NULL
