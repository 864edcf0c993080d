-- uses: stg_trips
WITH missing AS (
    SELECT DATE '2023-01-01' + range::INT AS day FROM range(365)
    EXCEPT
    SELECT weather_date FROM bronze_weather WHERE precipitation_sum_mm IS NOT NULL
), gaps AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS gap FROM missing
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY gap ORDER BY day) - 1) // 60 AS chunk FROM gaps
), chunks AS (
    SELECT min(day) AS chunk_start, max(day) AS chunk_end, count(*) AS day_count
    FROM numbered
    GROUP BY gap, chunk
)
SELECT chunks.*, count(trip_date) AS trip_count
FROM chunks LEFT JOIN stg_trips ON trip_date BETWEEN chunk_start AND chunk_end
GROUP BY ALL
