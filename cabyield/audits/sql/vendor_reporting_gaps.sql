SELECT vendorid,
       lag(pickup_at) OVER (PARTITION BY vendorid ORDER BY pickup_at) AS gap_start,
       pickup_at AS gap_end,
       date_sub('second', gap_start, gap_end) AS gap_seconds
FROM raw
WHERE vendorid IS NOT NULL AND pickup_month = source_month
QUALIFY gap_seconds > 3600
