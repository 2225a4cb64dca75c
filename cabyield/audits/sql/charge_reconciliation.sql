WITH differences AS (
    SELECT source_month, vendorid,
           cents - list_sum([round(100 * charge)::BIGINT
                             FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                            improvement_surcharge, congestion_surcharge, airport_fee, district_fee]
                             IF NOT isnan(charge)]) AS difference
    FROM all_valid
    WHERE feed != 'trip_reissues'
)
SELECT source_month, vendorid,
       count(*) AS trip_count,
       count(*) FILTER (difference > 0) AS over_trips,
       count(*) FILTER (difference < 0) AS under_trips,
       sum(difference)::BIGINT AS net_cents,
       max(abs(difference))::BIGINT AS worst_cents
FROM differences
GROUP BY ALL
