SELECT source_month, payment_method, feed = 'trip_reissues' AS reissued,
       count(*) AS trip_count, sum(cents) / 100 AS total_earnings, count(*) FILTER (tip_cents > 0) AS tipped_trips
FROM all_valid
WHERE feed = if(source_month IN (FROM reissued_months), 'trip_reissues', 'trips')
GROUP BY ALL
