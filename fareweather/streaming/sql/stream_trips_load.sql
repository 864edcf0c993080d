-- uses: load_window_rows
FROM load_window_rows ANTI JOIN bronze_trips USING (unique_key)
