-- uses: trip_weather_joined
WITH measures AS (
    SELECT unnest([
        'temperature_2m_max_c', 'temperature_2m_min_c', 'temperature_2m_mean_c',
        'precipitation_sum_mm', 'rain_sum_mm', 'snowfall_sum_cm', 'wind_speed_10m_max_kmh',
        'wind_gusts_10m_max_kmh', 'shortwave_radiation_sum_mj'
    ]) AS measure_name
), pairs AS (
    UNPIVOT (SELECT duration_minutes AS y, COLUMNS('_(c|mm|cm|kmh|mj)$') FROM trip_weather_joined)
    ON COLUMNS(* EXCLUDE (y)) INTO NAME measure_name VALUE x
)
SELECT
    measure_name,
    count(x) AS pair_count,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM measures LEFT JOIN pairs USING (measure_name)
GROUP BY measure_name
