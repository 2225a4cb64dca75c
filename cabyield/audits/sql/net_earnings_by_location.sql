WITH reports AS (
    SELECT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id,
           count(*) AS copies, sum(cents) AS reported, max(cents) AS charged
    FROM valid
    GROUP BY ALL
),
settled AS (
    SELECT *,
           least(charged, (
               SELECT coalesce(max(-cents), 0)
               FROM raw
               WHERE cents < 0
                 AND vendorid IS NOT DISTINCT FROM reports.vendorid
                 AND pickup_at = reports.pickup_at
                 AND dropoff_at = reports.dropoff_at
                 AND pu_location_id IS NOT DISTINCT FROM reports.pu_location_id
                 AND do_location_id IS NOT DISTINCT FROM reports.do_location_id
           )) AS refunded
    FROM reports
)
SELECT pu_location_id,
       sum(copies)::BIGINT AS reported_trips,
       count(*) AS distinct_trips,
       count(*) FILTER (refunded > 0) AS refunded_trips,
       sum(reported) / 100 AS reported_earnings,
       sum(reported - charged) / 100 AS repeated_amount,
       sum(refunded) / 100 AS refunded_amount,
       sum(charged - refunded) / 100 AS net_earnings
FROM settled
GROUP BY pu_location_id
