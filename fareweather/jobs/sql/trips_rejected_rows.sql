-- uses: dedup_latest_trip, stg_trips
SELECT *, 'superseded' AS reason
FROM (
    SELECT
        * EXCLUDE (pickup_census_tract, dropoff_census_tract, pickup_location, dropoff_location),
        trip_start_timestamp::DATE AS trip_date
    FROM bronze_trips
    EXCEPT ALL
    FROM dedup_latest_trip
)
UNION ALL
SELECT *, CASE
    WHEN trip_seconds IS NULL THEN 'seconds_missing'
    WHEN trip_seconds <= 0 THEN 'seconds_not_positive'
    WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 'miles_missing'
    ELSE 'miles_negative'
END
FROM (FROM dedup_latest_trip EXCEPT ALL FROM stg_trips)
