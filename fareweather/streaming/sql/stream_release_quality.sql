SELECT
    published_at,
    count(*) AS row_count,
    count(*) - count(unique_key) AS null_key_rows,
    count(*) - count(trip_start_timestamp) AS null_start_rows,
    count(*) - count(*) FILTER (trip_seconds > 0 AND trip_miles >= 0 AND NOT isnan(trip_miles))
        AS invalid_rows,
    count(*) FILTER (published_at > trip_start_timestamp + INTERVAL 336 HOURS) AS late_rows
FROM source_trips
GROUP BY published_at
