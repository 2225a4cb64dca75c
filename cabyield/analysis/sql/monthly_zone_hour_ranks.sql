WITH months AS (
    SELECT source_month, pu_borough, pu_zone, pickup_hour,
           count(*) AS trip_count,
           (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour
    FROM valid
    WHERE pu_zone IS NOT NULL
    GROUP BY source_month, pu_borough, pu_zone, pickup_hour
    QUALIFY sum(count(*)) OVER (PARTITION BY pu_borough, pu_zone, pickup_hour) >= 50
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY source_month ORDER BY earnings_per_hour DESC) AS month_rank FROM months
)
SELECT *,
       if(lag(source_month) OVER history = strftime((source_month || '-01')::DATE - 1, '%Y-%m'),
          lag(month_rank) OVER history, NULL) AS previous_rank,
       count(*) FILTER (month_rank <= 15) OVER (PARTITION BY pu_borough, pu_zone, pickup_hour) AS months_in_top_15
FROM ranked
WINDOW history AS (PARTITION BY pu_borough, pu_zone, pickup_hour ORDER BY source_month)
