SELECT is_airport_trip, trip_count, mean_total AS avg_total_per_trip,
       mean_minutes AS avg_duration_min, mean_per_minute AS avg_dollars_per_minute
FROM category_means
WHERE is_airport_trip IS NOT NULL
