SELECT pickup_hour,
       sum(trip_count)::BIGINT AS trips,
       (20 * sum(group_cents) + sum(tenths_of_hours)) // (2 * sum(tenths_of_hours)) / 100 AS earnings_per_hour
FROM zone_hours
WHERE trip_count >= 50
GROUP BY pickup_hour
