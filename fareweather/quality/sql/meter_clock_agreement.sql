-- uses: stg_trips
WITH trips AS (
    SELECT company, trip_seconds, CASE
        WHEN trip_end_timestamp >= trip_start_timestamp
        THEN trip_seconds - epoch(trip_end_timestamp - trip_start_timestamp)
    END AS excess
    FROM stg_trips
)
SELECT
    company, count(*) AS trip_count, count(*) - count(excess) AS unclocked_trips,
    count(*) FILTER (excess > 900) AS overmetered_trips,
    count(*) FILTER (excess < -900) AS undermetered_trips,
    avg(trip_seconds) / 60 AS avg_minutes,
    avg(trip_seconds) FILTER (excess BETWEEN -900 AND 900) / 60 AS confirmed_avg_minutes
FROM trips
GROUP BY company
