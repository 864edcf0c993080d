-- uses: feed_rows
FROM bronze_trips WHERE strftime(trip_start_timestamp, '%Y-%m') IS DISTINCT FROM '2023-11'
UNION ALL
FROM feed_rows WHERE strftime(trip_start_timestamp, '%Y-%m') = '2023-11'
