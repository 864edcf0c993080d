-- uses: trip_weather_joined
SELECT
    list_max([edge FOR edge IN [0, 1, 3, 10] IF edge <= trip_miles]) AS band_from_miles,
    weather_category, count(*) AS trip_count, sum(trip_miles) AS total_miles,
    sum(trip_seconds) / 3600 AS total_hours, total_miles / total_hours AS miles_per_hour
FROM trip_weather_joined
WHERE isfinite(trip_miles) AND trip_miles > 0
GROUP BY 1, 2
