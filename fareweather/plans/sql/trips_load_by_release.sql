WITH loads AS (
    SELECT DISTINCT published_at FROM source_trips
), offered AS (
    SELECT
        unique_key, published_at AS released,
        min(published_at) OVER (PARTITION BY unique_key) AS first_released
    FROM source_trips
    WHERE trip_start_timestamp::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
), counted AS (
    SELECT
        published_at,
        count(released) FILTER (unique_key IS NULL OR first_released = published_at)
            AS appended_rows,
        count(released) FILTER (unique_key IS NULL) AS null_key_rows,
        count(unique_key) FILTER (released = published_at AND first_released < released)
            AS skipped_rows
    FROM loads LEFT JOIN offered ON released <= published_at
    GROUP BY published_at
)
SELECT *, (sum(appended_rows) OVER (ORDER BY published_at))::BIGINT AS table_rows FROM counted
