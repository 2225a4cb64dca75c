SELECT pickup_hour,
       row_number() OVER ranking AS position,
       pu_borough, pu_zone, trip_count, earnings_per_hour,
       round(first(earnings_per_hour) OVER ranking - earnings_per_hour, 2) AS behind_best
FROM zone_hours
WHERE trip_count >= 50
WINDOW ranking AS (PARTITION BY pickup_hour ORDER BY earnings_per_hour DESC, pu_borough NULLS FIRST, pu_zone)
QUALIFY position <= 3
