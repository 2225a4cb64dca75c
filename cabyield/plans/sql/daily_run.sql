WITH watermark AS (
    SELECT coalesce(max(pickup_date), DATE '1900-01-01') FROM valid WHERE source_month < '2023-03'
)
SELECT pu_borough, pu_zone, pickup_hour,
       count(*) AS trip_count,
       sum(cents) / 100 AS total_earnings,
       (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour
FROM valid
WHERE pu_zone IS NOT NULL
  AND (source_month < '2023-03' OR (source_month = '2023-03' AND pickup_date > (FROM watermark)))
GROUP BY ALL
HAVING trip_count >= 50
