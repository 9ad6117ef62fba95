-- reading uploaded_requests as raw_requests
SELECT log_file,
    (row_number() OVER (PARTITION BY log_file ORDER BY attack_count DESC, ip))::int AS place,
    ip, total_requests, attack_count,
    if(attack_count > 0, 51, 0)::double AS max_score,
    if(attack_count > 0, 'MEDIUM', 'BENIGN') AS highest_severity,
    attack_types, place <= 5 AND attack_count > 0 AS blocked
FROM (
    SELECT log_file, ip, count(*) AS total_requests,
        count(*) FILTER (label <> 'benign') AS attack_count,
        list_sort(list_distinct(list(nullif(label, 'benign')))) AS attack_types
    FROM labelled_requests GROUP BY ALL
)
QUALIFY place <= 12
