-- uses: trip_weather_joined
SELECT
    weather_category, len(xs) AS trip_count,
    xs[(len(xs) * 50 + 99) // 100] AS p50_minutes,
    xs[(len(xs) * 90 + 99) // 100] AS p90_minutes,
    xs[(len(xs) * 99 + 99) // 100] AS p99_minutes
FROM (
    SELECT weather_category, list_sort(list(duration_minutes)) AS xs
    FROM trip_weather_joined
    GROUP BY weather_category
)
