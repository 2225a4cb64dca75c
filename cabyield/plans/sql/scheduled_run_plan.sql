WITH targets AS (
    SELECT *, coalesce(nullif(month_override, ''), strftime(run_at - INTERVAL 2 MONTH, '%Y-%m')) AS target_month
    FROM load_runs
),
sizes AS (
    SELECT source_month AS target_month, count(*) AS size FROM all_files WHERE feed != 'trip_reissues' GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN NOT regexp_full_match(target_month, '\d{4}-(0[1-9]|1[012])') THEN 'invalid'
                   WHEN target_month > strftime(run_at, '%Y-%m') THEN 'future'
                   WHEN size IS NULL THEN 'no_file'
                   ELSE 'ok' END AS status
    FROM targets
    LEFT JOIN sizes USING (target_month)
)
SELECT run_id, target_month, status,
       if(status = 'ok', size, NULL) AS file_rows,
       status = 'ok' AND count(*) FILTER (status = 'ok') OVER earlier > 1 AS is_reload
FROM judged
WINDOW earlier AS (PARTITION BY target_month ORDER BY run_at, run_id)
