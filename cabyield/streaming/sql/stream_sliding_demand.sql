SELECT pu_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, sum(cents) / 100 AS total_earnings, 36 * sum(cents) / sum(secs) AS earnings_per_hour
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid
)
WHERE pu_location_id IS NOT NULL
GROUP BY ALL
