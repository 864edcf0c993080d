-- uses: stg_trips
WITH days AS (
    SELECT
        weather_code, category IS NOT NULL AS is_listed, weather_date,
        count(category) FILTER (weather_description IS DISTINCT FROM description) AS reworded,
        (SELECT count(*) FROM stg_trips WHERE trip_date = weather_date) AS trips
    FROM bronze_weather LEFT JOIN weather_codes USING (weather_code)
    GROUP BY weather_code, is_listed, weather_date
)
SELECT
    weather_code, is_listed, count(*) AS day_count, max(weather_date) AS last_day,
    sum(reworded)::BIGINT AS reworded_rows, sum(trips)::BIGINT AS trip_count
FROM days
GROUP BY ALL
