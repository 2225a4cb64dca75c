WITH files AS (SELECT * FROM all_raw WHERE feed != 'trip_reissues'),
watermarks AS (
    SELECT DISTINCT source_month,
           (SELECT coalesce(max(pickup_date), DATE '1900-01-01')
            FROM files
            WHERE is_valid AND source_month < own.source_month) AS watermark
    FROM files AS own
)
SELECT source_month, watermark,
       count(*) FILTER (is_valid) AS valid_trips,
       count(*) FILTER (is_valid AND pickup_date <= watermark) AS missed_trips,
       coalesce(sum(cents) FILTER (is_valid AND pickup_date <= watermark), 0) / 100 AS missed_earnings,
       valid_trips > 0 AND valid_trips = missed_trips AS blocked
FROM files
JOIN watermarks USING (source_month)
GROUP BY source_month, watermark
