SELECT source_month, pickup_month,
       date_diff('month', (source_month || '-01')::DATE, (pickup_month || '-01')::DATE) AS months_off,
       count(*) AS stray_rows,
       count(*) FILTER (is_valid) AS valid_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_of_file
FROM raw
GROUP BY source_month, pickup_month
QUALIFY pickup_month IS DISTINCT FROM source_month
