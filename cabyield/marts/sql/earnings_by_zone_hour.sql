SELECT pu_borough, pu_zone, pickup_hour, trip_count,
       group_cents / 100 AS total_earnings,
       tenths_of_hours / 10 AS hours_worked,
       earnings_per_hour, avg_fare_per_trip,
       (2 * group_centimiles + trip_count) // (2 * trip_count) / 100 AS avg_distance_miles
FROM zone_hours
WHERE trip_count >= 50
