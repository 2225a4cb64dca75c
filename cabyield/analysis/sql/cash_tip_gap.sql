SELECT pu_location_id,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       sum(tip_cents) FILTER (payment_type = 1)
           / nullif(sum(fare_cents) FILTER (payment_type = 1 AND tip_cents IS NOT NULL), 0) AS card_tip_rate,
       card_tip_rate
           * coalesce(sum(fare_amount) FILTER (payment_type = 2 AND (tip_cents > 0) IS NOT TRUE), 0) AS unseen_tips,
       3600 * sum(total_amount) / sum(secs) AS recorded_per_hour,
       3600 * (sum(total_amount) + unseen_tips) / sum(secs) AS adjusted_per_hour
FROM valid
WHERE pu_location_id IS NOT NULL
GROUP BY pu_location_id
