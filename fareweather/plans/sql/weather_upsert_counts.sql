WITH batches AS (
    SELECT batch_id, count(*) AS batch_rows, CASE
        WHEN count(weather_date) < count(*) THEN 'null_date'
        WHEN count(DISTINCT weather_date) < count(*) THEN 'repeated_date'
        ELSE 'merged'
    END AS status
    FROM weather_batches
    GROUP BY batch_id
), merged AS (
    SELECT
        batch_id,
        batch_id = min(batch_id) OVER (PARTITION BY weather_date)
            AND weather_date NOT IN (SELECT weather_date FROM bronze_weather) AS is_new
    FROM weather_batches JOIN batches USING (batch_id)
    WHERE status = 'merged'
)
SELECT
    batch_id, status, batch_rows,
    count(*) FILTER (is_new) AS inserted_rows,
    count(*) FILTER (NOT is_new) AS matched_rows,
    (sum(count(is_new)) OVER (ORDER BY batch_id))::BIGINT AS running_total
FROM batches LEFT JOIN merged USING (batch_id)
GROUP BY batch_id, status, batch_rows
