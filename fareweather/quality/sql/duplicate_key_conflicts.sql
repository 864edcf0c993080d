WITH repeated AS (
    SELECT
        unique_key, count(*) AS row_count, count(DISTINCT published_at) AS release_count,
        min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
    FROM source_trips
    GROUP BY unique_key
    HAVING count(*) > 1
), versions AS (
    SELECT DISTINCT * EXCLUDE (published_at) FROM source_trips
)
SELECT
    unique_key, row_count, count(*) AS version_count, release_count, first_start, last_start,
    count(*) FILTER (trip_start_timestamp IS NOT DISTINCT FROM last_start) AS latest_versions
FROM repeated JOIN versions USING (unique_key)
GROUP BY unique_key, row_count, release_count, first_start, last_start
