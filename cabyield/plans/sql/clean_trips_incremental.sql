WITH watermark AS (
    SELECT coalesce(max(pickup_date), DATE '1900-01-01') FROM valid WHERE source_month <= '2022-12'
)
SELECT pickup_date, count(*) AS trip_count, sum(cents) / 100 AS total_earnings,
       pickup_date > (FROM watermark) AS is_new
FROM valid
WHERE source_month <= '2022-12' OR pickup_date > (FROM watermark)
GROUP BY pickup_date
