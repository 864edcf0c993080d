-- uses: stg_trips, stg_weather
SELECT
    unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    trip_date, round(trip_seconds / 60, 2) AS duration_minutes,
    fare, tips, tolls, extras, trip_total, payment_type, company,
    pickup_community_area, dropoff_community_area,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
    stg_weather.* EXCLUDE (weather_date)
FROM stg_trips LEFT JOIN stg_weather ON trip_date = weather_date
