-- uses: stg_trips
WITH routes AS (
    SELECT pickup_community_area, dropoff_community_area, list_sort(list(trip_seconds)) AS xs
    FROM stg_trips
    GROUP BY ALL
), quartiles AS (
    SELECT
        * EXCLUDE (xs),
        xs[(len(xs) + 3) // 4] AS q1_seconds, xs[(3 * len(xs) + 3) // 4] AS q3_seconds
    FROM routes
    WHERE len(xs) >= 8
)
SELECT
    unique_key, trip_date, pickup_community_area, dropoff_community_area, trip_seconds,
    q1_seconds, q3_seconds, if(trip_seconds > q3_seconds, 'long', 'short') AS side
FROM stg_trips JOIN quartiles USING (pickup_community_area, dropoff_community_area)
WHERE greatest(trip_seconds - q3_seconds, q1_seconds - trip_seconds)
    > 1.5 * (q3_seconds - q1_seconds)
