WITH compared AS (
    SELECT pickup_date,
           ln(fare_cents) - avg(ln(fare_cents)) OVER (
               PARTITION BY floor(4 * ln(centimiles)), floor(4 * ln(secs))
           ) AS excess
    FROM valid
    WHERE ratecodeid = 1 AND fare_cents > 0
),
days AS (
    SELECT pickup_date, count(*) AS trip_count, sum(excess) AS excess, sum(excess * excess) AS squares
    FROM compared
    GROUP BY pickup_date
),
sides AS (
    SELECT day.pickup_date, if(near.pickup_date < day.pickup_date, -1, 1) AS side,
           sum(near.excess) / sum(near.trip_count) AS level,
           sum(near.squares) / pow(sum(near.trip_count), 2) AS variance
    FROM days AS day JOIN days AS near ON near.pickup_date - day.pickup_date BETWEEN -7 AND 6
    GROUP BY ALL
),
steps AS (
    SELECT pickup_date, if(count(*) = 2, sum(side * level), NULL) AS step, 100 * exp(step) - 100 AS step_percent,
           step * step >= 16 * sum(variance) AS is_clear
    FROM sides
    GROUP BY pickup_date
)
SELECT pickup_date, trip_count, exp(excess / trip_count) AS price_level, step_percent,
       coalesce(is_clear AND abs(step_percent) >= 5, false) AND NOT EXISTS (
           FROM steps AS near
           WHERE near.is_clear AND abs(near.pickup_date - day.pickup_date) <= 7
             AND abs(near.step_percent) > abs(day.step_percent) + 1e-9
       ) AS is_change
FROM steps AS day JOIN days USING (pickup_date)
