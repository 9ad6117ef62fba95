SELECT *
FROM (
    SELECT 'method' AS dimension, method AS dimension_value, label FROM labelled_requests
    UNION ALL SELECT 'status', status::varchar, label FROM labelled_requests
    UNION ALL SELECT 'ip', ip, label FROM labelled_requests
    UNION ALL SELECT 'hour', hour(make_timestamp(epoch_us(ts)))::varchar, label
    FROM labelled_requests WHERE ts IS NOT NULL
) PIVOT (count(*) FOR label IN (
    'benign', 'brute_force', 'cmd_injection', 'path_traversal',
    'scanner', 'sensitive_probe', 'sqli', 'xss'))
