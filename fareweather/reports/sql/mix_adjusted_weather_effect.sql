-- uses: trip_weather_joined
WITH trips AS (
    SELECT *, hour(trip_start_timestamp) AS start_hour FROM trip_weather_joined
), cells AS (
    SELECT
        pickup_community_area, dropoff_community_area, start_hour,
        avg(duration_minutes) AS baseline
    FROM trips
    WHERE precipitation_sum_mm = 0
    GROUP BY ALL
)
SELECT
    weather_category, count(*) AS trip_count, count(baseline) AS matched_trips,
    avg(duration_minutes) FILTER (baseline IS NOT NULL) AS observed_minutes,
    avg(baseline) AS expected_minutes,
    observed_minutes / expected_minutes AS duration_ratio
FROM trips LEFT JOIN cells USING (pickup_community_area, dropoff_community_area, start_hour)
GROUP BY weather_category
