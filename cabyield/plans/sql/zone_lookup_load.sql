WITH records AS (
    SELECT regexp_extract(
               line,
               '^("\d{1,18}"|\d{1,18}),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$',
               ['a', 'b', 'c', 'd']
           ) AS found,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [found['a'], found['b'], found['c'], found['d']]] AS fields
    FROM zone_lookup_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_lookup_lines)
)
SELECT fields[1]::BIGINT AS locationid, fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM records
WHERE fields[1] IS NOT NULL
