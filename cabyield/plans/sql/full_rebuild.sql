SELECT 'earnings_by_zone_hour' AS mart, pu_borough, pu_zone AS label, pickup_hour, trip_count,
       avg_fare_per_trip AS avg_amount
FROM zone_hours
WHERE trip_count >= 50
UNION ALL
SELECT CASE WHEN payment_method IS NOT NULL THEN 'tipping_by_payment'
            WHEN is_airport_trip IS NOT NULL THEN 'airport_runs'
            ELSE 'trip_efficiency' END,
       NULL,
       coalesce(payment_method, is_airport_trip::VARCHAR, distance_bucket),
       NULL,
       trip_count,
       if(payment_method IS NULL, mean_total, mean_fare)
FROM category_means
