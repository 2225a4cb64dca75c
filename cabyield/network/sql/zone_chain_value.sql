WITH RECURSIVE routes AS MATERIALIZED (
    SELECT pu_location_id, do_location_id, count(*) AS trips, avg(total_amount) AS fare, avg(secs / 60) AS minutes
    FROM routed
    GROUP BY ALL
),
chains(fares, location_id, pickups, first_fare, expected_earnings, expected_minutes) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT (SELECT max(fares) + 1 FROM chains), pu_location_id, sum(trips), weighted_avg(fare, trips),
           weighted_avg(fare + coalesce(expected_earnings, 0), trips),
           weighted_avg(minutes + coalesce(expected_minutes, 0), trips)
    FROM routes
    LEFT JOIN chains ON location_id = do_location_id
    WHERE (SELECT max(fares) FROM chains) < 10
    GROUP BY pu_location_id
)
SELECT * EXCLUDE (fares), 60 * expected_earnings / expected_minutes AS earnings_per_hour FROM chains WHERE fares = 10
