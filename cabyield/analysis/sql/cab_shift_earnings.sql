WITH fares AS (
    SELECT cab_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, pulocationid, dolocationid,
           total_amount, date_sub('second', pickup_at, dropoff_at) AS secs
    FROM meter_feed
    WHERE cab_id IS NOT NULL AND secs BETWEEN 60 AND 43259 AND payment_type BETWEEN 1 AND 6
      AND try_cast(trip_distance AS DECIMAL(18, 2)) BETWEEN 0.01 AND 199.99
      AND try_cast(fare_amount AS DECIMAL(18, 2)) >= 0 AND try_cast(total_amount AS DECIMAL(18, 2)) >= 0
      AND coalesce(passenger_count, 0) BETWEEN 0 AND 8
    QUALIFY message_id = max(message_id) OVER (PARTITION BY cab_id, pickup_at)
),
gaps AS (
    SELECT *,
           (epoch_us(pickup_at) - max(epoch_us(dropoff_at)) OVER (
               PARTITION BY cab_id ORDER BY pickup_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) / 6e7 AS gap_min
    FROM fares
),
numbered AS (
    SELECT *, count(*) FILTER (gap_min > 360) OVER (PARTITION BY cab_id ORDER BY pickup_at) AS shift FROM gaps
)
SELECT cab_id, min(pickup_at) AS shift_start, max(dropoff_at) AS shift_end, count(*) AS fare_count,
       count(*) FILTER (gap_min < 0) AS overlapping_fares,
       coalesce(sum(gap_min) FILTER (gap_min BETWEEN 0 AND 360), 0) AS idle_min,
       sum(total_amount) AS total_earnings,
       3600 * total_earnings / sum(secs) AS earnings_per_hour,
       36e8 * total_earnings / (epoch_us(shift_end) - epoch_us(shift_start)) AS earnings_per_shift_hour
FROM numbered
GROUP BY cab_id, shift
