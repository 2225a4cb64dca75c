SELECT distance_bucket, trip_count, mean_total AS avg_total, mean_minutes AS avg_duration_min,
       mean_per_minute AS avg_dollars_per_minute, mean_tip_percent AS avg_tip_pct
FROM category_means
WHERE distance_bucket IS NOT NULL
