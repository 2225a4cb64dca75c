SELECT pu_borough, pu_zone, pickup_hour,
       count(*) AS trip_count,
       quantile_cont(total_amount / (secs / 60), 0.1) AS p10,
       quantile_cont(total_amount / (secs / 60), 0.5) AS p50,
       quantile_cont(total_amount / (secs / 60), 0.9) AS p90,
       36 * sum(cents) / sum(secs) AS earnings_per_hour,
       36 * (sum(cents) - max(cents)) / (sum(secs) - first(secs ORDER BY cents DESC, secs)) AS rate_without_top
FROM valid
WHERE pu_zone IS NOT NULL
GROUP BY ALL
HAVING trip_count >= 50
