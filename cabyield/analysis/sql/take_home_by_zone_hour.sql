WITH kept AS (
    SELECT *,
           cents - list_sum([
               coalesce(try_cast(charge AS DECIMAL(18, 2)) * 100, 0)::BIGINT
               FOR charge IN [
                   tolls_amount, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee, district_fee
               ]
           ]) AS kept_cents
    FROM valid
    WHERE pu_zone IS NOT NULL
),
rates AS (
    SELECT pu_borough, pu_zone, pickup_hour, count(*) AS trip_count,
           (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour,
           (7200 * sum(greatest(kept_cents, 0)) + sum(secs)) // (2 * sum(secs)) / 100 AS take_home_per_hour
    FROM kept
    GROUP BY pu_borough, pu_zone, pickup_hour
    HAVING count(*) >= 50
)
SELECT *,
       rank() OVER (PARTITION BY pickup_hour ORDER BY earnings_per_hour DESC) AS earnings_rank,
       rank() OVER (PARTITION BY pickup_hour ORDER BY take_home_per_hour DESC) AS take_home_rank
FROM rates
