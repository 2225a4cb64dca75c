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
timed AS (SELECT *, epoch_us(pickup_at) AS began, epoch_us(dropoff_at) AS ended FROM fares),
dropoffs AS (
    SELECT fare.dolocationid, fare.dropoff_at,
           (min(other.began) FILTER (other.began >= fare.ended) - fare.ended) / 6e7 AS wait_min,
           arg_min_null(other.pulocationid, other.began) FILTER (other.began >= fare.ended) AS next_location,
           bool_or(other.began < fare.ended) AS still_busy,
           sum(
               other.total_amount * greatest(least(other.ended, fare.ended + 3600000000) - other.began, 0)
               / (other.ended - other.began)
           ) AS earned
    FROM timed AS fare
    JOIN timed AS other
      ON other.cab_id = fare.cab_id AND other.ended > fare.ended
     AND other.pickup_at <= fare.dropoff_at + INTERVAL 6 HOUR
    GROUP BY fare.cab_id, fare.began, fare.ended, fare.dolocationid, fare.dropoff_at
)
SELECT dolocationid AS do_location_id, hour(dropoff_at) AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (next_location = dolocationid) AS stayed,
       avg(wait_min) AS avg_wait_min, avg(earned) AS avg_next_hour_earnings
FROM dropoffs
WHERE dolocationid IS NOT NULL AND NOT still_busy
GROUP BY ALL
