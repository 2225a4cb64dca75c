WITH limits AS (SELECT unnest([1, 5, 10, 25, 50, 100, 500])::BIGINT AS min_trips),
kept AS (
    SELECT *, (pu_borough, pu_zone, pickup_hour) AS name,
           row_number() OVER (PARTITION BY min_trips
                              ORDER BY earnings_per_hour DESC, pu_borough NULLS FIRST, pu_zone, pickup_hour) AS position
    FROM limits
    LEFT JOIN zone_hours ON trip_count >= min_trips
)
SELECT own.min_trips,
       count(own.trip_count) AS groups_kept,
       coalesce(sum(own.trip_count), 0)::BIGINT AS trips_covered,
       max(own.earnings_per_hour) AS best_rate,
       count(usual.trip_count) FILTER (own.position <= 15) AS top_15_shared
FROM kept AS own
LEFT JOIN (FROM kept WHERE min_trips = 50 AND position <= 15) AS usual ON own.name IS NOT DISTINCT FROM usual.name
GROUP BY own.min_trips
