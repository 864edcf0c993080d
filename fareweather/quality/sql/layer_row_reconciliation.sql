-- uses: trip_weather_joined
WITH seen AS (
    SELECT trip_start_timestamp::DATE AS trip_date, 'raw' AS layer FROM bronze_trips
    UNION ALL SELECT trip_date, 'picked' FROM dedup_latest_trip
    UNION ALL SELECT trip_date, 'staged' FROM stg_trips
    UNION ALL SELECT weather_date, 'weather' FROM bronze_weather
    UNION ALL SELECT trip_date, 'joined' FROM trip_weather_joined
)
SELECT
    trip_date,
    count(*) FILTER (layer = 'raw') AS bronze_rows,
    bronze_rows - count(*) FILTER (layer = 'picked') AS superseded_rows,
    count(*) FILTER (layer = 'picked') - count(*) FILTER (layer = 'staged') AS invalid_rows,
    count(*) FILTER (layer = 'staged') AS staged_rows,
    count(*) FILTER (layer = 'weather') AS weather_rows,
    count(*) FILTER (layer = 'joined') AS joined_rows
FROM seen
GROUP BY trip_date
HAVING bronze_rows > 0
