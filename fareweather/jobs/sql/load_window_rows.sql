-- uses: feed_rows
FROM feed_rows WHERE trip_start_timestamp::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
