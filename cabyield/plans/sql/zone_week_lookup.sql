SELECT pickup_at, dropoff_at, do_location_id, trip_distance AS trip_distance_miles, total_amount,
       secs / 60 AS trip_duration_min
FROM valid
WHERE pulocationid = 132 AND pickup_date BETWEEN DATE '2023-01-09' AND DATE '2023-01-15'
