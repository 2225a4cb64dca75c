WITH shifts AS (
    SELECT pu_borough, dayname(start) AS start_weekday, isodow(start) AS start_day, hour(start) AS start_hour,
           count(*) AS trip_count,
           (7200 * sum(cents) + sum(secs)) // (2 * sum(secs)) / 100 AS earnings_per_hour
    FROM (SELECT *, pickup_at - to_hours(unnest(range(8))) AS start FROM valid WHERE pu_borough IS NOT NULL)
    GROUP BY ALL
    HAVING trip_count >= 50
)
SELECT pu_borough,
       row_number() OVER (PARTITION BY pu_borough ORDER BY earnings_per_hour DESC, start_day, start_hour) AS position,
       start_weekday, start_hour, trip_count, earnings_per_hour
FROM shifts
QUALIFY position <= 3
