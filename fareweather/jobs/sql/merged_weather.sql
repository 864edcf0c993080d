-- The stored weather after a merge of weather_updates, which holds one row per date.
SELECT bronze_weather.* FROM bronze_weather ANTI JOIN weather_updates USING (weather_date)
UNION ALL
SELECT weather_updates.* FROM weather_updates LEFT JOIN bronze_weather USING (weather_date)
