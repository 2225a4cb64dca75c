SELECT pu_borough, pu_zone, pickup_hour,
       count(*) AS trip_count,
       sum(cents) / 100 AS total_earnings,
       (sum(secs) + 180) // 360 / 10 AS hours_worked,
       (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour
FROM all_valid
WHERE pu_zone IS NOT NULL AND NOT (feed = 'trips' AND source_month IN (FROM reissued_months))
GROUP BY ALL
HAVING trip_count >= 50
