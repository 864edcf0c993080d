-- uses: load_window_rows
FROM bronze_trips ANTI JOIN load_window_rows USING (unique_key)
UNION ALL
FROM load_window_rows WHERE unique_key IS NOT NULL
