WITH edition AS (
    SELECT DISTINCT * FROM zone_editions WHERE published_on = (SELECT max(published_on) FROM zone_editions)
),
changes AS (
    SELECT coalesce(old.locationid, new.locationid) AS locationid,
           CASE WHEN old.locationid IS NULL THEN 'added'
                WHEN new.locationid IS NULL THEN 'removed'
                WHEN old.borough IS DISTINCT FROM new.borough OR old.zone IS DISTINCT FROM new.zone
                     OR old.service_zone IS DISTINCT FROM new.service_zone THEN 'changed' END AS change,
           old.borough AS old_borough, old.zone AS old_zone, new.borough AS new_borough, new.zone AS new_zone
    FROM zones AS old
    FULL JOIN edition AS new ON old.locationid = new.locationid
)
SELECT *,
       (SELECT count(*) FROM valid WHERE pulocationid = changes.locationid) AS pickups,
       (SELECT count(*) FROM valid WHERE dolocationid = changes.locationid) AS dropoffs
FROM changes
WHERE change IS NOT NULL
