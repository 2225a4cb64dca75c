SELECT borough AS pu_borough, zone AS pu_zone,
       count(*) AS trip_count,
       sum(cents) / 100 AS total_earnings,
       36 * sum(cents) / sum(secs) AS earnings_per_hour,
       min(pickup_date) AS first_date,
       max(pickup_date) AS last_date
FROM (
    SELECT pulocationid AS locationid, pickup_date, cents, secs,
           (SELECT max(published_on) FROM zone_editions WHERE published_on <= pickup_date) AS published_on
    FROM valid
)
LEFT JOIN (SELECT DISTINCT * FROM zone_editions) USING (locationid, published_on)
GROUP BY ALL
