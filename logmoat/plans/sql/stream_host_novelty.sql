SELECT host, if(action = 'process_start', 'process', 'remote_ip') AS item_type,
    lower(if(action = 'process_start', name, remote_ip)) AS item_value, ts AS first_seen, event_id
FROM distinct_events
WHERE action IN ('process_start', 'conn_open') AND item_value <> '' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host, item_type, item_value ORDER BY ts, event_id) = 1
