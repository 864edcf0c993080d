-- uses: weather_backfill, trips_incremental_load
WITH ingested AS (
    WITH bronze_weather AS (FROM weather_backfill)
    FROM ($weather_daily_ingest)
)
FROM (
    WITH bronze_weather AS (FROM ingested), bronze_trips AS (FROM trips_incremental_load)
    FROM ($agg_trip_duration_by_weather)
)
