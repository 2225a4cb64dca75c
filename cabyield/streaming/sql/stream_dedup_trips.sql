SELECT DISTINCT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id, payment_type, total_amount FROM valid
