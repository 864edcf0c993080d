-- uses: published_rows, trips_incremental_load
WITH after_load AS (
    WITH bronze_trips AS (FROM trips_incremental_load)
    FROM ($published_rows)
)
SELECT 'before' AS phase, * FROM published_rows
UNION ALL
SELECT 'after', * FROM after_load
