SELECT trip_end, location_id, count(*) AS trip_count, sum(cents) / 100 AS total_earnings,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS trip_end, unnest([pulocationid, dolocationid]) AS location_id FROM valid
)
WHERE NOT EXISTS (FROM zones WHERE locationid = location_id)
GROUP BY ALL
