WITH quartiles AS (
    SELECT pu_location_id, do_location_id,
           list(fare_cents ORDER BY fare_cents) AS fares,
           fares[ceil(len(fares) / 4)::INT] AS low,
           fares[ceil(3 * len(fares) / 4)::INT] AS high
    FROM routed
    GROUP BY pu_location_id, do_location_id
    HAVING count(*) >= 10
)
SELECT pu_location_id, do_location_id, pickup_at, fare_amount, low / 100 AS q1, high / 100 AS q3,
       if(fare_cents < low, 'low', 'high') AS side
FROM routed
JOIN quartiles USING (pu_location_id, do_location_id)
WHERE fare_cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
