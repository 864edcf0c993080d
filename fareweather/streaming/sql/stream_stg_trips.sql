-- uses: load_window_rows
WITH bronze_trips AS (FROM load_window_rows)
FROM ($stg_trips)
