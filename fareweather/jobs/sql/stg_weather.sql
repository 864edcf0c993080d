SELECT
    bronze_weather.* EXCLUDE (
        weather_description, shortwave_radiation_sum_mj, ingestion_timestamp, data_source
    ),
    coalesce(description, weather_description, 'Unknown') AS weather_description,
    coalesce(category, 'Other') AS weather_category,
    shortwave_radiation_sum_mj
FROM bronze_weather LEFT JOIN weather_codes USING (weather_code)
