-- uses: chart_daily_duration
SELECT
    * EXCLUDE (trip_count),
    count(*) OVER earlier AS baseline_days,
    avg(avg_duration_minutes) OVER earlier AS baseline_minutes,
    if(
        baseline_days >= 7 AND stddev_samp(avg_duration_minutes) OVER earlier > 1e-12,
        (avg_duration_minutes - baseline_minutes) / stddev_samp(avg_duration_minutes) OVER earlier,
        NULL
    ) AS z_score
FROM chart_daily_duration
WHERE trip_date IS NOT NULL
WINDOW earlier AS (
    ORDER BY trip_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
