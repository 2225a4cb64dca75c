-- Views for all SQL twins. Amounts are whole cents, and (2 * n + d) // (2 * d) is n / d rounded half up.
WITH all_files AS NOT MATERIALIZED (
    SELECT *, 'trips' AS feed FROM trips
    UNION ALL BY NAME SELECT *, 'trip_reissues' AS feed FROM trip_reissues
    UNION ALL BY NAME SELECT *, 'trips_new_layout' AS feed FROM trips_new_layout
),
all_raw AS NOT MATERIALIZED (
    SELECT *,
           tpep_pickup_datetime AS pickup_at,
           tpep_dropoff_datetime AS dropoff_at,
           pulocationid AS pu_location_id,
           dolocationid AS do_location_id,
           pickup_at::DATE AS pickup_date,
           strftime(pickup_at, '%Y-%m') AS pickup_month,
           hour(pickup_at) AS pickup_hour,
           date_sub('second', pickup_at, dropoff_at) AS secs,
           try_cast(total_amount AS DECIMAL(18, 2)) AS total,
           (total * 100)::BIGINT AS cents,
           (try_cast(fare_amount AS DECIMAL(18, 2)) * 100)::BIGINT AS fare_cents,
           (try_cast(tip_amount AS DECIMAL(18, 2)) * 100)::BIGINT AS tip_cents,
           (try_cast(trip_distance AS DECIMAL(18, 2)) * 100)::BIGINT AS centimiles,
           list_concat(
               if(dropoff_at > pickup_at, [], ['ends_after_start']),
               if(secs // 60 BETWEEN 1 AND 720, [], ['duration']),
               if(centimiles > 0, [], ['distance_positive']),
               if(centimiles < 20000, [], ['distance_limit']),
               if(fare_cents >= 0, [], ['fare']),
               if(cents >= 0, [], ['total']),
               if(coalesce(passenger_count, 0) BETWEEN 0 AND 8, [], ['passengers']),
               if(payment_type IN (1, 2, 3, 4, 5, 6), [], ['payment'])
           ) AS failed_rules,
           len(failed_rules) = 0 AS is_valid
    FROM all_files
),
all_valid AS NOT MATERIALIZED (
    SELECT all_raw.*,
           borough AS pu_borough,
           zone AS pu_zone,
           coalesce(['card', 'cash'][payment_type], 'other') AS payment_method,
           list_has_any([1, 132, 138], [pulocationid, dolocationid]) AS is_airport_trip,
           ['0 to 1 mi', '1 to 3 mi', '3 to 6 mi', '6 to 12 mi', '12 mi and up'][
               len([miles FOR miles IN [0, 1, 3, 6, 12] IF trip_distance >= miles])
           ] AS distance_bucket,
           (120 * cents + secs) // (2 * nullif(secs, 0)) AS cents_per_minute,
           (200 * cents + centimiles) // (2 * nullif(centimiles, 0)) AS cents_per_mile,
           sign(tip_cents) * ((2000 * abs(tip_cents) + fare_cents) // (2 * nullif(fare_cents, 0))) AS tip_permille
    FROM all_raw
    LEFT JOIN zones ON locationid = pulocationid
    WHERE is_valid
),
raw AS NOT MATERIALIZED (SELECT * FROM all_raw WHERE feed = 'trips'),
valid AS NOT MATERIALIZED (SELECT * FROM all_valid WHERE feed = 'trips'),
routed AS NOT MATERIALIZED (SELECT * FROM valid WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
reissued_months AS (SELECT DISTINCT source_month FROM trip_reissues),
zone_hours AS (
    SELECT pu_borough, pu_zone, pickup_hour,
           count(*) AS trip_count,
           sum(cents) AS group_cents,
           sum(secs) AS group_secs,
           sum(centimiles) AS group_centimiles,
           (7200 * group_cents + group_secs) // (2 * group_secs) / 100 AS earnings_per_hour,
           (2 * group_cents + trip_count) // (2 * trip_count) / 100 AS avg_fare_per_trip,
           (group_secs + 180) // 360 AS tenths_of_hours
    FROM valid
    WHERE pu_zone IS NOT NULL
    GROUP BY pu_borough, pu_zone, pickup_hour
),
category_means AS (
    SELECT payment_method, is_airport_trip, distance_bucket,
           count(*) AS trip_count,
           (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS mean_total,
           (2 * sum(fare_cents) + count(*)) // (2 * count(*)) / 100 AS mean_fare,
           (2 * sum(centimiles) + count(*)) // (2 * count(*)) / 100 AS mean_miles,
           (sum(secs) + 3 * count(*)) // (6 * count(*)) / 10 AS mean_minutes,
           (2 * sum(cents_per_minute) + count(*)) // (2 * count(*)) / 100 AS mean_per_minute,
           (2 * sum(cents_per_mile) + count(*)) // (2 * count(*)) / 100 AS mean_per_mile,
           sign(sum(tip_cents)) * ((2 * abs(sum(tip_cents)) + count(tip_cents))
               // (2 * nullif(count(tip_cents), 0))) / 100 AS mean_tip,
           sign(sum(tip_permille)) * ((2 * abs(sum(tip_permille)) + count(tip_permille))
               // (2 * nullif(count(tip_permille), 0))) / 10 AS mean_tip_percent,
           (2000 * count(*) FILTER (tip_cents > 0) + count(*)) // (2 * count(*)) / 10 AS percent_tipped
    FROM valid
    GROUP BY GROUPING SETS (payment_method, is_airport_trip, distance_bucket)
)
