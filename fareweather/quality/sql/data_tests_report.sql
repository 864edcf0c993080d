-- uses: data_tests_failures
WITH declared (table_name, column_name, test_names) AS (
    VALUES
        ('bronze_trips', 'unique_key', ['not_null']),
        ('bronze_weather', 'weather_date', ['not_null', 'unique']),
        ('stg_weather', 'weather_date', ['not_null', 'unique']),
        ('stg_trips', 'unique_key', ['not_null', 'unique']),
        ('stg_trips', 'trip_date', ['not_null']),
        ('trip_weather_joined', 'unique_key', ['not_null', 'unique']),
        ('trip_weather_joined', 'trip_date', ['not_null']),
        ('trip_weather_joined', 'duration_minutes', ['not_null']),
        ('agg_trip_duration_by_weather', 'trip_date', ['not_null'])
), tests AS (
    SELECT table_name, column_name, unnest(test_names) AS test_name FROM declared
)
SELECT
    tests.*,
    if(test_name = 'unique', count(row_count), coalesce(max(row_count), 0)) AS failures,
    count(row_count) = 0 AS passed
FROM tests LEFT JOIN data_tests_failures USING (table_name, column_name, test_name)
GROUP BY table_name, column_name, test_name
