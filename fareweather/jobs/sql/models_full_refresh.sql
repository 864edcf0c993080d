-- uses: agg_trip_duration_by_weather
WITH stored AS (
    SELECT 'stg_trips' AS model, trip_date AS day FROM stg_trips
    UNION ALL SELECT 'stg_weather', weather_date FROM stg_weather
    UNION ALL SELECT 'trip_weather_joined', trip_date FROM trip_weather_joined
    UNION ALL SELECT 'agg_trip_duration_by_weather', trip_date FROM agg_trip_duration_by_weather
), models (model_name, layer) AS (
    VALUES
        ('stg_trips', 'staging'), ('stg_weather', 'staging'),
        ('trip_weather_joined', 'marts'), ('agg_trip_duration_by_weather', 'marts')
)
SELECT
    model_name, layer, count(model) AS row_count, count(DISTINCT day) AS day_count,
    min(day) AS first_day, max(day) AS last_day
FROM models LEFT JOIN stored ON model = model_name
GROUP BY ALL
