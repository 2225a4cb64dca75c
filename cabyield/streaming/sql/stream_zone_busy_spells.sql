WITH gaps AS (
    SELECT *, pickup_at > lag(pickup_at) OVER (PARTITION BY pu_location_id ORDER BY pickup_at) + INTERVAL 600 SECONDS
              AS after_gap
    FROM valid
    WHERE pu_location_id IS NOT NULL
)
SELECT pu_location_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup,
       count(*) AS trip_count, sum(cents) / 100 AS total_earnings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pu_location_id ORDER BY pickup_at) AS spell FROM gaps)
GROUP BY pu_location_id, spell
HAVING trip_count >= 3
