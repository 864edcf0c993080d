-- uses: trip_weather_joined
WITH grouped AS (
    SELECT
        trip_date, weather_code, weather_description, weather_category, temperature_2m_mean_c,
        precipitation_sum_mm, rain_sum_mm, snowfall_sum_cm, wind_speed_10m_max_kmh,
        wind_gusts_10m_max_kmh,
        count(*) AS trip_count,
        min(duration_minutes) AS shortest,
        max(duration_minutes) AS longest,
        [list(duration_minutes), list(trip_miles), list(trip_total)] AS series
    FROM trip_weather_joined
    GROUP BY ALL
), summed AS (
    SELECT * REPLACE (
        [
            {
                n: list_count(xs),
                outsized: list_sum([x FOR x IN xs IF abs(x) >= 1e24]),
                micros: list_sum([(try_cast(x AS DECIMAL(30, 6)) * 1000000)::HUGEINT FOR x IN xs])
            }
            FOR xs IN series
        ] AS series
    )
    FROM grouped
), averaged AS (
    SELECT * REPLACE (
        [
            coalesce(
                s.outsized / s.n,
                sign(s.micros) * ((abs(s.micros) + 5000 * s.n) // (10000 * s.n)) / 100
            )
            FOR s IN series
        ] AS series
    )
    FROM summed
)
SELECT
    * EXCLUDE (shortest, longest, series),
    series[1] AS avg_duration_minutes,
    shortest AS min_duration_minutes,
    longest AS max_duration_minutes,
    series[2] AS avg_trip_miles,
    series[3] AS avg_trip_total
FROM averaged
