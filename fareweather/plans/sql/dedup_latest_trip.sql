SELECT
    * EXCLUDE (pickup_census_tract, dropoff_census_tract, pickup_location, dropoff_location),
    trip_start_timestamp::DATE AS trip_date
FROM bronze_trips
QUALIFY 1 = row_number() OVER (
    PARTITION BY unique_key
    ORDER BY
        trip_start_timestamp DESC, taxi_id DESC, trip_end_timestamp DESC, trip_seconds DESC,
        trip_miles DESC, pickup_community_area DESC, dropoff_community_area DESC, fare DESC,
        tips DESC, tolls DESC, extras DESC, trip_total DESC, payment_type DESC, company DESC,
        pickup_latitude DESC, pickup_longitude DESC, dropoff_latitude DESC, dropoff_longitude DESC
)
