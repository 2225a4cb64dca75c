WITH directions AS (
    SELECT airport_id, direction, count(*) AS trip_count, avg(total_amount) AS avg_total,
           avg(secs) / 60 AS avg_duration_min,
           avg_total / avg_duration_min AS dollars_per_minute,
           avg_total / (avg_duration_min + 40) AS with_queue_per_minute,
           (SELECT 60 * sum(total_amount) / sum(secs) FROM valid WHERE NOT is_airport_trip) AS city_per_minute
    FROM (SELECT *, unnest([pulocationid, dolocationid]) AS airport_id, unnest(['from', 'to']) AS direction FROM valid)
    WHERE airport_id IN (1, 132, 138)
    GROUP BY airport_id, direction
)
SELECT *, avg_total / nullif(city_per_minute, 0) - avg_duration_min AS break_even_wait_min FROM directions
