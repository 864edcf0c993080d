-- uses: load_window_rows
WITH stored AS (
    FROM bronze_trips
    WHERE trip_start_timestamp::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
), unmatched AS (
    SELECT unique_key FROM (FROM load_window_rows EXCEPT ALL FROM stored)
    UNION
    SELECT unique_key FROM (FROM stored EXCEPT ALL FROM load_window_rows)
), counted AS (
    SELECT
        unique_key,
        (SELECT count(*) FROM load_window_rows f WHERE f.unique_key = u.unique_key) AS source_rows,
        (SELECT count(*) FROM stored s WHERE s.unique_key = u.unique_key) AS bronze_rows
    FROM unmatched u
    WHERE unique_key IS NOT NULL
)
SELECT
    unique_key,
    CASE 0 WHEN bronze_rows THEN 'missing' WHEN source_rows THEN 'withdrawn' ELSE 'different' END
        AS status,
    source_rows, bronze_rows
FROM counted
