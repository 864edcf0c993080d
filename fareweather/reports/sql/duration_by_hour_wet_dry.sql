-- uses: wet_and_dry_trips
SELECT
    isodow(trip_start_timestamp)::INT AS iso_weekday, hour(trip_start_timestamp)::INT AS start_hour,
    count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
    avg(duration_minutes) FILTER (wet) AS wet_avg_minutes,
    avg(duration_minutes) FILTER (NOT wet) AS dry_avg_minutes,
    wet_avg_minutes / dry_avg_minutes AS wet_to_dry
FROM wet_and_dry_trips
GROUP BY iso_weekday, start_hour
