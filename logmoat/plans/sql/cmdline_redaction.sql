SELECT event_id, host,
    if(length(masked) > 500, left(masked, 500) || '...[TRUNCATED]', masked) AS cmdline,
    len(regexp_extract_all(command, pattern))::int AS secrets_masked,
    length(masked) > 500 AS truncated
FROM (
    SELECT event_id, host, coalesce(cmdline, '') AS command,
        '(?i)(password|token|secret|key|passwd|apikey)\s*[:=]\s*\S+' AS pattern,
        regexp_replace(command, pattern, '\1=***REDACTED***', 'g') AS masked
    FROM distinct_events WHERE action = 'process_start'
)
