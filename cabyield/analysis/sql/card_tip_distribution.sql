WITH bands AS (
    SELECT pu_borough, least(tip_permille // 50 * 5, 50) AS band_start, count(*) AS trip_count
    FROM valid
    WHERE payment_type = 1 AND fare_cents > 0 AND tip_cents >= 0
    GROUP BY ALL
)
SELECT *,
       trip_count / sum(trip_count) OVER borough AS share,
       sum(trip_count) OVER (borough ORDER BY band_start) / sum(trip_count) OVER borough AS cumulative_share
FROM bands
WINDOW borough AS (PARTITION BY pu_borough)
