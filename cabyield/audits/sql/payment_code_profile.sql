SELECT source_month, payment_type,
       coalesce(payment_type BETWEEN 1 AND 6, false) AS is_accepted,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_of_file,
       count(*) FILTER (plausible) AS otherwise_valid,
       avg(fare_amount) FILTER (plausible) AS avg_fare,
       avg(secs / 60) FILTER (plausible) AS avg_duration_min
FROM (SELECT *, is_valid OR failed_rules = ['payment'] AS plausible FROM raw)
GROUP BY source_month, payment_type
