SELECT payment_method, trip_count, mean_fare AS avg_fare, mean_tip AS avg_tip,
       mean_tip_percent AS avg_tip_pct, percent_tipped AS pct_trips_with_recorded_tip
FROM category_means
WHERE payment_method IS NOT NULL
