-- uses: weather_payload_validation
WITH steps AS (
    SELECT *, coalesce(chunk_days, 60) AS step, unnest(range(end_date - start_date + 1))::INT AS nth
    FROM backfill_runs
    WHERE coalesce(chunk_days, 60) >= 1
), chunks AS (
    SELECT
        run_id, (nth // step + 1)::BIGINT AS chunk_no,
        min(start_date + nth) AS chunk_start, max(start_date + nth) AS chunk_end
    FROM steps
    GROUP BY ALL
), calls AS (
    SELECT run_id, start_date AS chunk_start, end_date AS chunk_end, status
    FROM weather_payloads JOIN weather_payload_validation USING (payload_id)
)
SELECT
    chunks.*, count(status) AS attempts, count(*) FILTER (status IN ('ok', 'empty')) > 0 AS is_done
FROM chunks LEFT JOIN calls USING (run_id, chunk_start, chunk_end)
GROUP BY ALL
