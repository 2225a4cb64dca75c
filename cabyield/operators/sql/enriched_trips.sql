SELECT pickup_date, pickup_at, dropoff_at, round(passenger_count)::BIGINT AS passenger_count,
       trip_distance AS trip_distance_miles, pu_location_id, do_location_id, payment_type,
       fare_amount, tip_amount, tolls_amount, total_amount, secs / 60 AS trip_duration_min,
       pu_borough, pu_zone, borough AS do_borough, zone AS do_zone,
       pickup_hour, dayname(pickup_at) AS pickup_weekday,
       cents_per_mile / 100 AS dollars_per_mile,
       cents_per_minute / 100 AS dollars_per_minute,
       tip_permille / 10 AS tip_pct,
       is_airport_trip, payment_method
FROM valid
LEFT JOIN zones ON locationid = dolocationid
