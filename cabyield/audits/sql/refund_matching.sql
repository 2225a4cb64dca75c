SELECT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id,
       abs(cents) / 100 AS amount,
       count(*) FILTER (cents < 0) AS refund_rows,
       count(*) FILTER (cents > 0) AS charge_rows,
       least(refund_rows, charge_rows) AS matched,
       CASE WHEN charge_rows = 0 THEN 'orphan'
            WHEN matched < refund_rows THEN 'over_refunded'
            ELSE 'matched' END AS status
FROM raw
GROUP BY 1, 2, 3, 4, 5, 6
HAVING refund_rows > 0
