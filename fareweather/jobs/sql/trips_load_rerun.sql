-- uses: stream_trips_load, trips_incremental_load
WITH appended AS (
    SELECT 1 AS run_no, * FROM stream_trips_load
    UNION ALL
    SELECT 2, * FROM load_window_rows ANTI JOIN trips_incremental_load USING (unique_key)
)
SELECT
    run_no, trip_start_timestamp::DATE AS trip_date,
    count(*) AS appended_rows, count(*) - count(unique_key) AS null_key_rows
FROM appended
GROUP BY ALL
