-- uses: agg_trip_duration_by_weather, trips_incremental_load
WITH rebuilt AS (
    WITH bronze_trips AS (FROM trips_incremental_load)
    FROM ($agg_trip_duration_by_weather)
)
SELECT *, true AS is_changed FROM (FROM rebuilt EXCEPT FROM agg_trip_duration_by_weather)
UNION ALL
SELECT *, false FROM (FROM rebuilt INTERSECT FROM agg_trip_duration_by_weather)
