WITH delivered AS (SELECT *, feed = 'trip_reissues' AS reissued FROM all_raw),
calendar AS (
    SELECT source_month, reissued,
           unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT source_month, reissued, (source_month || '-01')::DATE AS first_day FROM delivered)
),
days AS (
    SELECT source_month, reissued, pickup_date,
           count(feed) AS row_count,
           count(*) FILTER (is_valid) AS valid_trips,
           median(count(*) FILTER (is_valid)) OVER (PARTITION BY source_month, reissued) AS usual_trips
    FROM calendar
    LEFT JOIN delivered USING (source_month, reissued, pickup_date)
    GROUP BY source_month, reissued, pickup_date
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN valid_trips < row_count / 2 THEN 'rejected'
            ELSE 'thin' END AS problem
FROM days
WHERE row_count = 0 OR valid_trips < greatest(row_count, usual_trips) / 2
