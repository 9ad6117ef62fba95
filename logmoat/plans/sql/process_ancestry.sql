WITH RECURSIVE walks AS (
    SELECT poll_id, pid, host, ppid, [pid] AS visited, [lower(coalesce(name, ''))] AS lineage
    FROM polled_processes
    UNION ALL
    SELECT w.poll_id, w.pid, w.host, p.ppid, [p.pid] || visited,
        [lower(coalesce(p.name, ''))] || lineage
    FROM walks w JOIN polled_processes p ON p.poll_id = w.poll_id AND p.pid = w.ppid
    WHERE NOT list_contains(visited, p.pid)
)
SELECT poll_id, pid, host, (len(visited) - 1)::int AS depth, visited[1] AS root_pid, lineage
FROM walks
QUALIFY depth = max(depth) OVER (PARTITION BY poll_id, pid)
