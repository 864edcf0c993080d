-- uses: stg_trips
WITH trips AS (
    SELECT *, (
        SELECT max(weather_date) FROM bronze_weather
        WHERE snowfall_sum_cm > 0 AND weather_date <= trip_date
    ) AS last_snow
    FROM stg_trips
    WHERE trip_date IS NOT NULL
)
SELECT
    least(trip_date - last_snow, 8)::INT AS days_since_snow, count(DISTINCT trip_date) AS day_count,
    count(*) AS trip_count, avg(trip_seconds / 60) AS avg_duration_minutes
FROM trips
GROUP BY ALL
