SELECT source_month, fate,
       count(*) AS row_count,
       coalesce(sum(cents), 0) / 100 AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_of_file
FROM (
    SELECT source_month, cents, 'rejected' AS fate FROM raw WHERE NOT is_valid
    UNION ALL
    SELECT source_month, cents,
           CASE WHEN pu_zone IS NULL THEN 'no_zone'
                WHEN count(*) OVER (PARTITION BY pu_borough, pu_zone, pickup_hour) < 50 THEN 'thin_group'
                ELSE 'in_mart' END
    FROM valid
)
GROUP BY source_month, fate
