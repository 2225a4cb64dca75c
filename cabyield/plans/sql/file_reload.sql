SELECT source_month, pickup_date, count(*) AS row_count, coalesce(sum(cents), 0) / 100 AS total_amount
FROM all_raw
WHERE feed = if(source_month IN (FROM reissued_months), 'trip_reissues', 'trips')
GROUP BY ALL
