WITH first_issues AS (SELECT * FROM trips WHERE source_month IN (FROM reissued_months))
SELECT source_month, tpep_pickup_datetime::DATE AS pickup_date,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_rows,
       count(*) FILTER (outcome = 'removed') AS removed_rows,
       count(*) FILTER (outcome = 'added') AS added_rows,
       bool_or(outcome != 'unchanged') AS changed
FROM (
    SELECT *, 'unchanged' AS outcome FROM (FROM first_issues INTERSECT ALL FROM trip_reissues)
    UNION ALL SELECT *, 'removed' FROM (FROM first_issues EXCEPT ALL FROM trip_reissues)
    UNION ALL SELECT *, 'added' FROM (FROM trip_reissues EXCEPT ALL FROM first_issues)
)
GROUP BY ALL
