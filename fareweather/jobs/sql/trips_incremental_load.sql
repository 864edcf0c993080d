-- uses: stream_trips_load
FROM bronze_trips UNION ALL FROM stream_trips_load
