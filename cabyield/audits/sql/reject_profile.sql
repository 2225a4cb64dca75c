WITH verdicts AS (
    SELECT source_month, failed_rules,
           unnest(['ends_after_start', 'duration', 'distance_positive', 'distance_limit',
                   'fare', 'total', 'passengers', 'payment']) AS rule,
           unnest(range(1, 9)) AS rule_no
    FROM raw
)
SELECT source_month, rule, rule_no,
       count(*) AS file_rows,
       count(*) FILTER (list_contains(failed_rules, rule)) AS failing_rows,
       count(*) FILTER (failed_rules[1] = rule) AS first_failing_rows,
       count(*) FILTER (failed_rules = [rule]) AS only_failing_rows
FROM verdicts
GROUP BY ALL
