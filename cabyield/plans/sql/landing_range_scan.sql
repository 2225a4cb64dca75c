SELECT source_month[1:4]::BIGINT AS year,
       source_month[6:7]::BIGINT AS month,
       count(*) AS row_count,
       min(pickup_at) AS first_pickup,
       max(pickup_at) AS last_pickup,
       sum(count(*)) OVER (ORDER BY source_month)::BIGINT AS rows_so_far
FROM raw
WHERE source_month BETWEEN '2022-12' AND '2023-02'
GROUP BY source_month
