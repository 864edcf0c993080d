SELECT * EXCLUDE (payment_type) FROM bronze_trips
