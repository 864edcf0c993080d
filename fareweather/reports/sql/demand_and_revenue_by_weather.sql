-- uses: stg_trips, stg_weather
WITH days AS (
    SELECT row_number() OVER () AS day_no, weather_date, weather_category
    FROM stg_weather
    WHERE weather_date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
)
SELECT
    weather_category,
    count(DISTINCT day_no) AS day_count,
    count(trip_date) / day_count AS trips_per_day,
    sum(if(isfinite(trip_total), trip_total, 0)) / day_count AS revenue_per_day,
    sum(if(isfinite(tips), tips, 0))
        / nullif(round(sum(if(isfinite(fare), fare, 0)), 9), 0) AS tip_rate
FROM days LEFT JOIN stg_trips ON trip_date = weather_date
GROUP BY weather_category
