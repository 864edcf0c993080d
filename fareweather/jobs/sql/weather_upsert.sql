WITH accepted AS (
    SELECT batch_id FROM weather_batches GROUP BY ALL HAVING count(DISTINCT weather_date) = count(*)
), weather_updates AS (
    SELECT * EXCLUDE (batch_id)
    FROM weather_batches SEMI JOIN accepted USING (batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY weather_date)
)
FROM ($merged_weather)
