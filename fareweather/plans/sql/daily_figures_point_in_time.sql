-- uses: weather_payload_unnest
WITH releases AS (
    SELECT DISTINCT published_at AS as_of FROM source_trips
), latest AS (
    SELECT as_of, trip_start_timestamp::DATE AS trip_date, trip_seconds, trip_miles
    FROM releases JOIN source_trips ON published_at <= as_of
    WHERE trip_date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, unique_key
        ORDER BY
            trip_start_timestamp DESC, taxi_id DESC, trip_end_timestamp DESC, trip_seconds DESC,
            trip_miles DESC
    )
), figures AS (
    SELECT as_of, trip_date, count(*) AS trip_count, avg(trip_seconds / 60) AS avg_duration_minutes
    FROM latest
    WHERE trip_seconds > 0 AND trip_miles >= 0 AND NOT isnan(trip_miles)
    GROUP BY ALL
), known_weather AS (
    SELECT
        as_of, weather_date AS trip_date, payload_id, precipitation_sum_mm,
        coalesce(category, 'Other') AS weather_category
    FROM releases
    JOIN weather_payload_unnest ON ingestion_timestamp <= as_of
    LEFT JOIN weather_codes USING (weather_code)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, weather_date ORDER BY ingestion_timestamp DESC, payload_id DESC
    )
)
FROM figures LEFT JOIN known_weather USING (as_of, trip_date)
