WITH agent AS (SELECT * FROM distinct_events WHERE starts_with(source, 'agent_'))
SELECT event_id, 'process' AS view_name, host, ts, coalesce(name, 'unknown') AS process_name,
    coalesce(parent_name, 'unknown') AS parent_name, cmdline AS detail
FROM agent WHERE action = 'process_start'
UNION ALL BY NAME
SELECT event_id, 'network' AS view_name, host, ts, actor AS process_name, remote_ip, remote_port,
    if(json_type(attrs, 'laddr') = 'VARCHAR', attrs ->> 'laddr', NULL) AS detail
FROM agent WHERE action = 'conn_open'
UNION ALL BY NAME
SELECT event_id, 'churn' AS view_name, host, ts, target AS detail,
    try_cast(json_extract(attrs, 'count')::varchar AS bigint) AS change_count,
    try_cast(json_extract(attrs, 'window_seconds')::varchar AS double) AS window_seconds
FROM agent WHERE action = 'file_churn'
