SELECT pu_location_id, do_location_id, pickup_hour,
       count(*) AS estimated_trips,
       sum(count(*)) OVER ()::BIGINT AS all_trips
FROM routed
GROUP BY 1, 2, 3
QUALIFY estimated_trips >= 0.0005 * all_trips
