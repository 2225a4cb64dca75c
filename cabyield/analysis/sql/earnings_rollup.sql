SELECT CASE grouping(pu_borough, pu_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS area_level,
       pu_borough, pu_zone, pickup_hour,
       count(*) AS trip_count,
       count(DISTINCT pickup_date) AS active_days,
       sum(cents) / 100 AS total_earnings,
       36 * sum(cents) / sum(secs) AS earnings_per_hour
FROM valid
GROUP BY ROLLUP (pu_borough, pu_zone), ROLLUP (pickup_hour)
HAVING trip_count > 0
