WITH versions AS (
    SELECT *,
           is_valid AND feed = 'trips' AS counted_before,
           is_valid AND feed = if(swapped, 'trip_reissues', 'trips') AS counted_after
    FROM (SELECT *, source_month IN (FROM reissued_months) AS swapped FROM all_raw)
    WHERE feed != 'trips_new_layout'
)
SELECT pickup_date,
       bool_or(swapped) AS affected,
       count(*) FILTER (counted_before) AS trips_before,
       count(*) FILTER (counted_after) AS trips_after,
       coalesce(sum(cents) FILTER (counted_after), 0) / 100 AS earnings_after
FROM versions
GROUP BY pickup_date
HAVING trips_before + trips_after > 0
