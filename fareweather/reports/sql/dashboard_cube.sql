-- uses: trip_weather_joined
SELECT
    grouping(trip_month, weather_category, company)::INT AS rolled_up,
    trip_month, weather_category, company,
    count(*) AS trip_count, count(DISTINCT taxi_id) AS taxi_count,
    avg(duration_minutes) AS avg_duration_minutes
FROM (SELECT *, date_trunc('month', trip_date)::DATE AS trip_month FROM trip_weather_joined)
GROUP BY CUBE (trip_month, weather_category, company)
HAVING count(*) > 0
