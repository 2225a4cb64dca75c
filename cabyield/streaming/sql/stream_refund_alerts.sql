SELECT DISTINCT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id, charge.total_amount AS amount
FROM raw AS charge
JOIN raw AS refund USING (vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id)
WHERE charge.cents > 0 AND refund.cents = -charge.cents
