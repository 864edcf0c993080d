WITH firsts AS (
    SELECT trip_start_timestamp::DATE AS trip_date, published_at::DATE AS published_on
    FROM source_trips
    WHERE unique_key IS NOT NULL AND trip_date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
    QUALIFY 1 = row_number() OVER (PARTITION BY unique_key ORDER BY published_at, trip_date)
), counted AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS trip_month,
        floor((published_on - trip_date) / 7)::BIGINT AS lag_weeks,
        count(*) AS trip_count
    FROM firsts
    GROUP BY ALL
)
SELECT
    *,
    sum(trip_count) OVER (PARTITION BY trip_month ORDER BY lag_weeks)
        / sum(trip_count) OVER (PARTITION BY trip_month) AS share_published
FROM counted
