SELECT 'bronze_trips' AS table_name, trip_start_timestamp::DATE AS row_day, count(*) AS row_count
FROM bronze_trips GROUP BY ALL
UNION ALL
SELECT 'bronze_weather', weather_date, count(*) FROM bronze_weather GROUP BY ALL
