WITH pieces AS (
    SELECT *, greatest(pickup_at, hour_start) AS since, least(dropoff_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT pickup_at, dropoff_at,
                 unnest(range(date_trunc('hour', pickup_at), dropoff_at, INTERVAL 1 HOUR)) AS hour_start
          FROM valid)
),
levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS level
    FROM (SELECT unnest([pickup_at, dropoff_at]) AS moment, unnest([1, -1]) AS step FROM valid)
    GROUP BY moment
)
SELECT hour_start,
       count(*) FILTER (pickup_at >= hour_start) AS trips_started,
       count(*) AS trips_active,
       max(level)::BIGINT AS peak_trips,
       sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS busy_hours
FROM pieces
ASOF JOIN levels ON since >= moment
GROUP BY hour_start
