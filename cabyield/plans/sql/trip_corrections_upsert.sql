WITH totals AS (
    SELECT vendorid, pickup_at, dropoff_at, pu_location_id, do_location_id,
           max(total_amount) FILTER (feed = 'trips') AS stored,
           max(total_amount) FILTER (feed = 'trip_reissues') AS corrected
    FROM all_valid
    WHERE feed != 'trips_new_layout'
    GROUP BY ALL
)
SELECT * EXCLUDE (stored, corrected),
       coalesce(corrected, stored) AS total_amount,
       stored AS previous_total,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN corrected != stored THEN 'updated' ELSE 'kept' END AS action
FROM totals
