-- uses: stg_trips, stg_weather
WITH gaps AS (
    SELECT
        taxi_id, trip_date,
        (epoch_us(lead(trip_start_timestamp) OVER shift) - epoch_us(trip_end_timestamp)) / 60e6
            AS gap
    FROM stg_trips
    WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
    WINDOW shift AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, unique_key NULLS FIRST)
)
SELECT
    weather_category, count(*) AS gap_count, count(DISTINCT taxi_id) AS taxi_count,
    avg(gap) AS avg_idle_minutes
FROM gaps LEFT JOIN stg_weather ON weather_date = trip_date
WHERE gap BETWEEN 0 AND 120
GROUP BY weather_category
