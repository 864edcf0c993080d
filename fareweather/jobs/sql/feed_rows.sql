SELECT * EXCLUDE (published_at) REPLACE (
    pickup_census_tract::VARCHAR AS pickup_census_tract,
    dropoff_census_tract::VARCHAR AS dropoff_census_tract
)
FROM source_trips
