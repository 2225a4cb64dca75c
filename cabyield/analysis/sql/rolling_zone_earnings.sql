WITH days AS (
    SELECT pu_location_id, pickup_date, count(*) AS trip_count, sum(cents) AS cents, sum(secs) AS secs
    FROM valid
    WHERE pu_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT pu_location_id, pickup_date, trip_count,
       sum(trip_count) OVER this_week::BIGINT AS trips_7d,
       36 * sum(cents) OVER this_week / sum(secs) OVER this_week AS rate_7d,
       36 * sum(cents) OVER last_week / sum(secs) OVER last_week AS previous_rate_7d
FROM days
WINDOW this_week AS (PARTITION BY pu_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_week AS (PARTITION BY pu_location_id ORDER BY pickup_date
                     RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
