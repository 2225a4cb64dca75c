WITH clean AS (SELECT * FROM valid WHERE source_month = '2023-01'),
groups AS (
    SELECT count(*) AS size FROM clean WHERE pu_zone IS NOT NULL GROUP BY pu_borough, pu_zone, pickup_hour
)
SELECT 'zones' AS table_name, count(*) AS row_count, NULL::BIGINT AS trip_count FROM zones
UNION ALL SELECT 'raw_trips', count(*), NULL FROM raw WHERE source_month = '2023-01'
UNION ALL SELECT 'clean_trips', count(*), NULL FROM clean
UNION ALL SELECT 'earnings_by_zone_hour', count(*), coalesce(sum(size), 0)::BIGINT FROM groups WHERE size >= 50
UNION ALL SELECT 'tipping_by_payment', count(DISTINCT payment_method), count(*) FROM clean
UNION ALL SELECT 'airport_runs', count(DISTINCT is_airport_trip), count(*) FROM clean
UNION ALL SELECT 'trip_efficiency', count(DISTINCT distance_bucket), count(*) FROM clean
