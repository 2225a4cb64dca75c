WITH hours AS (
    SELECT pu_location_id, pickup_date, pickup_hour, count(*) AS trips, sum(cents) AS cents
    FROM valid
    WHERE pu_location_id IS NOT NULL AND pickup_month = source_month
    GROUP BY ALL
),
grid AS (
    SELECT pu_location_id, unnest((SELECT list(DISTINCT pickup_date) FROM hours)) AS pickup_date
    FROM (SELECT DISTINCT pu_location_id FROM hours)
)
SELECT pu_location_id, pickup_date,
       coalesce(sum(trips), 0)::BIGINT AS trip_count,
       median(trip_count) OVER (PARTITION BY pu_location_id, isodow(pickup_date)) AS usual_trips,
       sum(cents) / 100 AS total_earnings,
       first(pickup_hour ORDER BY trips DESC, pickup_hour) AS peak_hour
FROM grid
LEFT JOIN hours USING (pu_location_id, pickup_date)
GROUP BY pu_location_id, pickup_date
QUALIFY trip_count >= 5 AND trip_count >= 3 * usual_trips
