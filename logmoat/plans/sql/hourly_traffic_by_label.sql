SELECT *
FROM (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, label
    FROM labelled_requests WHERE ts IS NOT NULL
) PIVOT (count(*) FOR label IN (
    'benign', 'brute_force', 'cmd_injection', 'path_traversal',
    'scanner', 'sensitive_probe', 'sqli', 'xss'))
