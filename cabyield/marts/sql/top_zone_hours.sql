SELECT * EXCLUDE (group_cents, group_secs, group_centimiles, tenths_of_hours)
FROM zone_hours
WHERE trip_count >= 50
ORDER BY earnings_per_hour DESC, pu_borough NULLS FIRST, pu_zone, pickup_hour
LIMIT 15
