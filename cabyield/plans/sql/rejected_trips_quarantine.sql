SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       passenger_count, trip_distance, payment_type, fare_amount, total_amount, failed_rules
FROM raw
WHERE NOT is_valid
