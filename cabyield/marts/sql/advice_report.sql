SELECT question, label, row_number() OVER (PARTITION BY question ORDER BY merit DESC, label) AS position,
       trip_count, value
FROM (
    SELECT 'tipping', payment_method, trip_count, percent_tipped, trip_count FROM category_means
    UNION ALL
    SELECT 'airport', ['other', 'airport'][is_airport_trip::INT + 1], trip_count, mean_per_minute, is_airport_trip::INT
    FROM category_means
    UNION ALL
    SELECT 'distance', distance_bucket, trip_count, mean_per_minute, mean_per_minute FROM category_means
) AS answers(question, label, trip_count, value, merit)
WHERE label IS NOT NULL
