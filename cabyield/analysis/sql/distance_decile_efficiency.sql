SELECT decile, count(*) AS trip_count, min(trip_distance) AS min_miles, max(trip_distance) AS max_miles,
       avg(total_amount) AS avg_total,
       60 * sum(total_amount) / sum(secs) AS dollars_per_minute,
       sum(total_amount) / sum(trip_distance) AS dollars_per_mile
FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY trip_distance) - 1) // count(*) OVER () AS decile FROM valid)
GROUP BY decile
