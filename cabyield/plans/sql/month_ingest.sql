SELECT source_month, pickup_date, count(*) AS row_count, coalesce(sum(cents), 0) / 100 AS total_amount
FROM all_raw
WHERE (feed = 'trips' AND pickup_month IS DISTINCT FROM '2023-01')
   OR (feed = 'trip_reissues' AND source_month = '2023-01')
GROUP BY ALL
