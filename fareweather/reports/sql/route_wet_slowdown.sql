-- uses: wet_and_dry_trips
SELECT
    pickup_community_area, dropoff_community_area,
    count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
    median(duration_minutes) FILTER (wet) AS wet_median_minutes,
    median(duration_minutes) FILTER (NOT wet) AS dry_median_minutes,
    wet_median_minutes / dry_median_minutes AS wet_to_dry
FROM wet_and_dry_trips
WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
GROUP BY pickup_community_area, dropoff_community_area
HAVING wet_trips > 0 AND dry_trips > 0
