SELECT pickup_date,
       count(*) AS raw_rows,
       count(*) FILTER (is_valid) AS clean_rows,
       coalesce(sum(cents) FILTER (is_valid), 0) / 100 AS clean_earnings
FROM raw
WHERE source_month BETWEEN '2022-11' AND '2023-02'
  AND (pickup_month > source_month AND pickup_month <= '2023-02') IS NOT TRUE
GROUP BY ALL
