-- reading logged_requests as raw_requests
SELECT count(*) AS total_parsed_rows,
    (SELECT count(*) FROM access_log_rejects) AS total_rejects,
    count(*) FILTER (label <> 'benign') AS total_attacks,
    count(*) FILTER (label = 'benign') AS benign,
    count(*) FILTER (label = 'brute_force') AS brute_force,
    count(*) FILTER (label = 'cmd_injection') AS cmd_injection,
    count(*) FILTER (label = 'path_traversal') AS path_traversal,
    count(*) FILTER (label = 'scanner') AS scanner,
    count(*) FILTER (label = 'sensitive_probe') AS sensitive_probe,
    count(*) FILTER (label = 'sqli') AS sqli,
    count(*) FILTER (label = 'xss') AS xss
FROM labelled_requests
