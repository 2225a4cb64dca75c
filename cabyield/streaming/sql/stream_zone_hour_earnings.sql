SELECT pu_borough, pu_zone, pickup_hour, trip_count, group_cents / 100 AS total_earnings,
       tenths_of_hours / 10 AS hours_worked, earnings_per_hour
FROM zone_hours
WHERE trip_count >= 50
