SELECT is_airport_trip, trip_count, mean_total AS avg_total_per_trip, mean_miles AS avg_distance_miles,
       mean_minutes AS avg_duration_min, mean_per_minute AS avg_dollars_per_minute,
       mean_per_mile AS avg_dollars_per_mile
FROM category_means
WHERE is_airport_trip IS NOT NULL
