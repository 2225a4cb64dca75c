WITH features AS (
    SELECT source_month,
           unnest(['pickup_location', 'pickup_hour', 'payment_method', 'distance_bucket']) AS feature,
           unnest([pulocationid::VARCHAR, pickup_hour::VARCHAR, payment_method, distance_bucket]) AS category
    FROM valid
),
shares AS (
    SELECT source_month AS month, feature, category,
           count(*) / sum(count(*)) OVER (PARTITION BY source_month, feature) AS share
    FROM features
    GROUP BY source_month, feature, category
),
months AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM (SELECT DISTINCT source_month FROM valid)
),
shifts AS (
    SELECT source_month, feature, previous_month, category, abs(sum(if(month = source_month, share, -share))) AS shift
    FROM months
    JOIN shares ON month IN (source_month, previous_month)
    WHERE previous_month IS NOT NULL
    GROUP BY ALL
)
SELECT source_month, feature, previous_month, sum(shift) / 2 AS drift, max(shift) AS largest_shift
FROM shifts
GROUP BY ALL
