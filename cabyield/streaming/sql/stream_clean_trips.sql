SELECT pickup_date,
       count(*) FILTER (is_valid) AS clean_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       coalesce(sum(cents) FILTER (is_valid), 0) / 100 AS clean_earnings,
       coalesce(sum(secs) FILTER (is_valid), 0) / 60 AS clean_minutes
FROM raw
GROUP BY pickup_date
