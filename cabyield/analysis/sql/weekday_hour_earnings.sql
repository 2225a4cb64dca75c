SELECT dayname(pickup_at) AS pickup_weekday, pickup_hour,
       count(*) AS trip_count,
       36 * sum(cents) / sum(secs) AS earnings_per_hour,
       3600 * sum(trip_distance) / sum(secs) AS miles_per_hour,
       avg(is_airport_trip::INT) AS airport_share,
       earnings_per_hour / (SELECT 36 * nullif(sum(cents), 0) / sum(secs) FROM valid) AS rate_index
FROM valid
GROUP BY 1, 2
