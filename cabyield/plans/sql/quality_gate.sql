WITH builds(build, bad_codes) AS (
    SELECT 'standard', count(*) FROM valid WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'no_payment_rule', count(payment_type) FROM raw WHERE failed_rules = ['payment']
),
tests AS (
    SELECT *, unnest(['pickup_date', 'pickup_at', 'trip_duration_min', 'fare_amount', 'payment_type',
                      'earnings_per_hour']) AS column_name
    FROM builds
)
SELECT build,
       if(column_name = 'earnings_per_hour', 'earnings_by_zone_hour', 'clean_trips') AS table_name,
       column_name,
       if(column_name = 'payment_type', 'accepted_values', 'not_null') AS test,
       CASE WHEN column_name = 'payment_type' THEN bad_codes
            WHEN column_name = 'earnings_per_hour' AND bad_codes > 0 THEN NULL
            ELSE 0 END AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'pass' WHEN failing_rows > 0 THEN 'fail' ELSE 'skipped' END AS status
FROM tests
