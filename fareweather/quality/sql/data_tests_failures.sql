-- uses: agg_trip_duration_by_weather
WITH tested (table_name, column_name, must_be_unique, cell) AS (
    SELECT 'bronze_trips', 'unique_key', false, unique_key FROM bronze_trips
    UNION ALL SELECT 'bronze_weather', 'weather_date', true, weather_date::VARCHAR
        FROM bronze_weather
    UNION ALL SELECT 'stg_weather', 'weather_date', true, weather_date::VARCHAR FROM stg_weather
    UNION ALL SELECT 'stg_trips', 'unique_key', true, unique_key FROM stg_trips
    UNION ALL SELECT 'stg_trips', 'trip_date', false, trip_date::VARCHAR FROM stg_trips
    UNION ALL SELECT 'trip_weather_joined', 'unique_key', true, unique_key FROM trip_weather_joined
    UNION ALL SELECT 'trip_weather_joined', 'trip_date', false, trip_date::VARCHAR
        FROM trip_weather_joined
    UNION ALL SELECT 'trip_weather_joined', 'duration_minutes', false, duration_minutes::VARCHAR
        FROM trip_weather_joined
    UNION ALL SELECT 'agg_trip_duration_by_weather', 'trip_date', false, trip_date::VARCHAR
        FROM agg_trip_duration_by_weather
)
SELECT
    table_name, column_name, if(cell IS NULL, 'not_null', 'unique') AS test_name,
    cell AS failing_value, count(*) AS row_count
FROM tested
GROUP BY table_name, column_name, must_be_unique, cell
HAVING cell IS NULL OR (must_be_unique AND count(*) > 1)
