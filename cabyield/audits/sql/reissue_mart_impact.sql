WITH afterwards AS (
    SELECT pu_borough, pu_zone, pickup_hour, count(*) AS trip_count,
           (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour
    FROM all_valid
    WHERE pu_zone IS NOT NULL
      AND (feed = 'trip_reissues' OR feed = 'trips' AND source_month NOT IN (FROM reissued_months))
    GROUP BY pu_borough, pu_zone, pickup_hour
),
compared AS (
    SELECT coalesce(old.pu_borough, new.pu_borough) AS pu_borough,
           coalesce(old.pu_zone, new.pu_zone) AS pu_zone,
           coalesce(old.pickup_hour, new.pickup_hour) AS pickup_hour,
           coalesce(old.trip_count, 0) AS trips_before,
           coalesce(new.trip_count, 0) AS trips_after,
           old.earnings_per_hour AS rate_before,
           new.earnings_per_hour AS rate_after
    FROM zone_hours AS old
    FULL JOIN afterwards AS new
      ON old.pu_borough IS NOT DISTINCT FROM new.pu_borough
     AND old.pu_zone = new.pu_zone
     AND old.pickup_hour = new.pickup_hour
)
SELECT *, CASE WHEN trips_before < 50 THEN 'enters' WHEN trips_after < 50 THEN 'leaves' ELSE 'changes' END AS change
FROM compared
WHERE (trips_before >= 50 OR trips_after >= 50) AND (trips_before != trips_after OR rate_before != rate_after)
