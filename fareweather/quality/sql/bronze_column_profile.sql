WITH months AS (
    SELECT
        date_trunc('month', trip_start_timestamp)::DATE AS trip_month,
        count(*) AS row_count,
        {
            filled: count(COLUMNS(*)),
            nans: count(
                nullif(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', false)
            ),
            kinds: count(DISTINCT COLUMNS(*))
        }
    FROM bronze_trips
    GROUP BY trip_month
)
SELECT
    trip_month, column_name, row_count, row_count - figures.filled AS null_count,
    figures.nans AS nan_count, figures.kinds AS distinct_count
FROM (
    UNPIVOT months ON COLUMNS(* EXCLUDE (trip_month, row_count)) INTO NAME column_name VALUE figures
)
