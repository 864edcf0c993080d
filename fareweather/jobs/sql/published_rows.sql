-- uses: trip_weather_joined, agg_trip_duration_by_weather
SELECT
    'secure_trips_view' AS object_name, trip_start_timestamp::DATE AS trip_date,
    count(*) AS row_count, count(*) AS trip_count, 22 AS column_count, false AS has_payment_type
FROM bronze_trips
GROUP BY ALL
UNION ALL
SELECT 'trip_weather_joined', trip_date, count(*), count(*), 33, true
FROM trip_weather_joined
GROUP BY ALL
UNION ALL
SELECT 'agg_trip_duration_by_weather', trip_date, count(*), sum(trip_count)::BIGINT, 16, false
FROM agg_trip_duration_by_weather
GROUP BY ALL
