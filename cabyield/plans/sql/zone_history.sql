WITH listings AS (
    SELECT DISTINCT *, (SELECT min(published_on) FROM zone_editions WHERE published_on > own.published_on) AS until
    FROM zone_editions AS own
),
starts AS (
    SELECT *, (published_on, borough, zone, service_zone) IS DISTINCT FROM
              lag((until, borough, zone, service_zone)) OVER (PARTITION BY locationid ORDER BY published_on) AS is_new
    FROM listings
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY locationid ORDER BY published_on) AS version_no FROM starts
)
SELECT locationid, version_no, borough, zone, service_zone,
       min(published_on) AS valid_from,
       last(until ORDER BY published_on) AS valid_to
FROM numbered
GROUP BY ALL
