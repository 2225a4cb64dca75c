WITH waits AS (
    SELECT own.do_location_id, hour(own.dropoff_at) AS dropoff_hour,
           date_sub('second', own.dropoff_at, later.pickup_at) AS wait
    FROM valid AS own
    ASOF LEFT JOIN valid AS later ON later.pulocationid = own.dolocationid AND own.dropoff_at < later.pickup_at
    WHERE own.do_location_id IS NOT NULL
)
SELECT do_location_id, dropoff_hour,
       count(*) AS dropoffs,
       count(*) FILTER (wait IS NULL OR wait > 3600) AS stranded,
       avg(wait / 60) FILTER (wait <= 3600) AS avg_wait_min,
       max(wait / 60) FILTER (wait <= 3600) AS max_wait_min
FROM waits
GROUP BY ALL
