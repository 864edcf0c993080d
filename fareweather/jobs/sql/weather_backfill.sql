-- uses: backfill_weather_updates
WITH weather_updates AS (FROM backfill_weather_updates)
FROM ($merged_weather)
