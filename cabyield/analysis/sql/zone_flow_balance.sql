SELECT *, dropoffs - pickups AS surplus_cabs, pickups / nullif(dropoffs, 0) AS pickups_per_dropoff
FROM (
    SELECT *,
           (SELECT count(*) FROM valid WHERE pulocationid = locationid AND pickup_hour = hour_of_day) AS pickups,
           (SELECT count(*) FROM valid WHERE dolocationid = locationid AND hour(dropoff_at) = hour_of_day) AS dropoffs
    FROM (SELECT locationid, unnest(range(24)) AS hour_of_day, zone FROM zones)
)
