WITH routes AS (
    SELECT pu_location_id, do_location_id, pu_zone, zone AS do_zone,
           count(*) AS trip_count,
           count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS share_of_origin,
           avg(total_amount) AS avg_total,
           median(secs) / 60 AS median_duration_min,
           36 * sum(cents) / sum(secs) AS earnings_per_hour
    FROM routed
    LEFT JOIN zones ON locationid = do_location_id
    GROUP BY 1, 2, 3, 4
)
SELECT routes.*, coalesce(back.trip_count, 0) AS return_trips
FROM routes
LEFT JOIN routes AS back
       ON back.pu_location_id = routes.do_location_id AND back.do_location_id = routes.pu_location_id
