SELECT c.poll_id, item_no::int AS item_no, c.host, c.ts, entry.pid,
    coalesce(p.name, 'unknown') AS process_name,
    coalesce(entry.local_ip || ':' || entry.local_port, '0.0.0.0:0') AS laddr,
    entry.remote_ip, entry.remote_port, entry.remote_ip || ':' || entry.remote_port AS target
FROM (
    SELECT *, unnest(connections) AS entry, generate_subscripts(connections, 1) AS item_no,
        (SELECT s.poll_id FROM host_polls s
         WHERE s.collector = 'process' AND s.host = n.host AND s.polled_at <= n.polled_at
         ORDER BY s.polled_at DESC, s.poll_id DESC LIMIT 1) AS snapshot_id
    FROM sequenced_polls n WHERE collector = 'network'
) c
LEFT JOIN polled_processes p ON p.poll_id = snapshot_id AND p.pid = entry.pid
WHERE entry.status = 'ESTABLISHED' AND target IS NOT NULL
