SELECT * EXCLUDE (masked, username),
    if(length(masked) > 500, left(masked, 500) || '...[TRUNCATED]', masked) AS cmdline,
    coalesce(nullif(cmdline, ''), name) AS target,
    coalesce(nullif(username, ''), 'SYSTEM') AS actor
FROM (
    SELECT p.poll_id, p.pid, p.host, p.ts, p.ppid, lower(coalesce(p.name, '')) AS name,
        lower(coalesce(parent.name, '')) AS parent_name, lower(coalesce(p.exe, '')) AS exe,
        regexp_replace(coalesce(array_to_string(p.cmdline, ' '), ''),
            '(?i)(password|token|secret|key|passwd|apikey)\s*[:=]\s*\S+', '\1=***REDACTED***', 'g'
        ) AS masked,
        p.username
    FROM polled_processes p
    LEFT JOIN polled_processes parent ON parent.poll_id = p.poll_id AND parent.pid = p.ppid
    ANTI JOIN polled_processes earlier ON earlier.poll_id = p.previous_id AND earlier.pid = p.pid
        AND earlier.create_time IS NOT DISTINCT FROM p.create_time
    WHERE p.previous_id IS NOT NULL
)
