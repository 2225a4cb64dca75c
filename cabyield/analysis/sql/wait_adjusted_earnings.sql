WITH waits AS (
    SELECT own.*, least(coalesce(date_sub('second', own.dropoff_at, later.pickup_at), 3600), 3600) AS wait
    FROM valid AS own
    ASOF LEFT JOIN valid AS later ON later.pulocationid = own.dolocationid AND own.dropoff_at < later.pickup_at
)
SELECT pu_location_id, pickup_hour,
       count(*) AS trip_count,
       avg(wait) / 60 AS avg_wait_min,
       36 * sum(cents) / sum(secs) AS earnings_per_hour,
       36 * sum(cents) / sum(secs + wait) AS adjusted_per_hour
FROM waits
WHERE pu_location_id IS NOT NULL
GROUP BY ALL
HAVING trip_count >= 50
