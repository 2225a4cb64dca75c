SELECT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id,
       count(*) AS copies,
       count(DISTINCT (passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, fare_amount, extra,
                       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
                       airport_fee)) AS versions,
       (sum(cents) - max(cents)) / 100 AS excess_amount
FROM valid
GROUP BY ALL
HAVING copies > 1
