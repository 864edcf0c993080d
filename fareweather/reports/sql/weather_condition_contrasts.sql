-- uses: agg_trip_duration_by_weather
WITH conditions AS (
    SELECT unnest(['rain', 'snow', 'frost', 'wind']) AS condition_name
), observations AS (
    SELECT
        avg_duration_minutes AS x,
        unnest(['rain', 'snow', 'frost', 'wind']) AS condition_name,
        unnest([
            rain_sum_mm > 0, snowfall_sum_cm > 0, temperature_2m_mean_c < 0,
            wind_speed_10m_max_kmh >= 30
        ]) AS holds
    FROM agg_trip_duration_by_weather
), sides AS (
    SELECT
        condition_name,
        count(x) FILTER (holds) AS days_with, count(x) FILTER (NOT holds) AS days_without,
        avg(x) FILTER (holds) AS mean_with, avg(x) FILTER (NOT holds) AS mean_without,
        var_samp(x) FILTER (holds) / days_with AS a,
        var_samp(x) FILTER (NOT holds) / days_without AS b,
        count(DISTINCT x) FILTER (holds) > 1 OR count(DISTINCT x) FILTER (NOT holds) > 1 AS varies
    FROM conditions LEFT JOIN observations USING (condition_name)
    GROUP BY condition_name
)
SELECT
    * EXCLUDE (a, b, varies),
    if(varies, (mean_with - mean_without) / sqrt(a + b), NULL) AS t_statistic,
    if(varies, (a + b) ** 2 / (a * a / (days_with - 1) + b * b / (days_without - 1)), NULL)
        AS degrees_of_freedom
FROM sides
