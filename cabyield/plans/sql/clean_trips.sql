SELECT pickup_date, pickup_at, dropoff_at, round(passenger_count)::BIGINT AS passenger_count,
       trip_distance AS trip_distance_miles, pu_location_id, do_location_id, payment_type,
       fare_amount, tip_amount, tolls_amount, total_amount, secs / 60 AS trip_duration_min
FROM valid
