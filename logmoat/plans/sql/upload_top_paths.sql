-- reading uploaded_requests as raw_requests
SELECT log_file,
    (row_number() OVER (PARTITION BY log_file ORDER BY attacks DESC, hits DESC, path))::int AS place,
    path, hits, attacks, attack_types
FROM (
    SELECT log_file, path, count(*) AS hits, count(*) FILTER (label <> 'benign') AS attacks,
        list_sort(list_distinct(list(nullif(label, 'benign')))) AS attack_types
    FROM labelled_requests GROUP BY ALL
)
QUALIFY place <= 10
