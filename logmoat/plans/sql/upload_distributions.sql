-- reading uploaded_requests as raw_requests
SELECT log_file, 'status' AS dimension, status::varchar AS dimension_value, count(*) AS requests
FROM labelled_requests GROUP BY ALL
UNION ALL
SELECT log_file, 'method', method, count(*) FROM labelled_requests GROUP BY ALL
UNION ALL
SELECT log_file, 'severity', level, count(*) FILTER (level = if(label = 'benign', 'BENIGN', 'MEDIUM'))
FROM labelled_requests, unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'BENIGN']) AS levels(level)
GROUP BY ALL
