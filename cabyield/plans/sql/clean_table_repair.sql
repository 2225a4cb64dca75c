WITH watermark AS (
    SELECT coalesce(max(pickup_date), DATE '1900-01-01') AS latest FROM valid WHERE source_month <= '2022-12'
)
SELECT pickup_date,
       count(*) FILTER (source_month <= '2022-12') AS trips_before,
       count(*) AS trips_after,
       sum(cents) / 100 AS earnings_after
FROM valid
WHERE pickup_date <= (FROM watermark)
GROUP BY pickup_date
HAVING trips_before < trips_after
