WITH cells AS (
    SELECT source_month, column_name, cell, if(isnan(cell), NULL, cell + 0) AS value
    FROM trips
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (passenger_count, trip_distance, pulocationid, dolocationid,
                                                    payment_type, fare_amount, tip_amount, tolls_amount, total_amount))
)
SELECT source_month, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(cell) - count(value) AS nan_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_count,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value
FROM cells
GROUP BY ALL
