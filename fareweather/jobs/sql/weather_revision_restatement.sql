-- uses: stg_trips, stg_weather, weather_upsert
WITH revised AS (
    WITH bronze_weather AS (FROM weather_upsert)
    FROM ($stg_weather)
), trips AS (
    SELECT
        *,
        (SELECT min(weather_category) FROM stg_weather WHERE weather_date = trip_date)
            AS old_category,
        (SELECT min(weather_category) FROM revised WHERE weather_date = trip_date) AS new_category
    FROM stg_trips
    WHERE trip_date IS NOT NULL
)
SELECT
    old_category, new_category, count(DISTINCT trip_date) AS day_count, count(*) AS trip_count,
    avg(trip_seconds / 60) AS avg_duration_minutes
FROM trips
GROUP BY ALL
