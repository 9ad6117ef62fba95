-- reading uploaded_requests as raw_requests
SELECT log_file, label AS category, count(*) AS hits,
    coalesce(MAP {
        'sqli': 'T1190', 'xss': 'T1059.007', 'path_traversal': 'T1083', 'brute_force': 'T1110.001',
        'cmd_injection': 'T1059', 'scanner': 'T1595', 'sensitive_probe': 'T1595'
    }[label], 'T1000') AS mitre_id,
    (row_number() OVER (PARTITION BY log_file ORDER BY count(*) DESC, label))::int AS place
FROM labelled_requests
WHERE label <> 'benign'
GROUP BY log_file, label
