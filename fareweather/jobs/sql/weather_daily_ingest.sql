-- uses: daily_weather_updates
WITH weather_updates AS (FROM daily_weather_updates)
FROM ($merged_weather)
