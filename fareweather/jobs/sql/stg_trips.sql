-- uses: dedup_latest_trip
FROM dedup_latest_trip
WHERE trip_seconds > 0 AND trip_miles >= 0 AND NOT isnan(trip_miles)
