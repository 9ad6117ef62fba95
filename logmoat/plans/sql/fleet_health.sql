SELECT host, max(ts) AS last_seen,
    (epoch_us(max(max(ts)) OVER ()) - epoch_us(last_seen)) / 1e6 AS silent_seconds,
    CASE WHEN silent_seconds <= 60 THEN 'online' WHEN silent_seconds <= 180 THEN 'stale'
        ELSE 'offline' END AS state,
    last(cpu ORDER BY ts, event_id) FILTER (is_report AND cpu IS NOT NULL) AS cpu_percent,
    last(ram ORDER BY ts, event_id) FILTER (is_report AND ram IS NOT NULL) AS ram_mb,
    coalesce(cpu_percent > 2 OR ram_mb > 100, false) AS over_budget
FROM (
    SELECT *, action = 'heartbeat' AND ts IS NOT NULL AS is_report,
        try_cast(json_extract(attrs, 'cpu_percent')::varchar AS double) AS cpu,
        try_cast(json_extract(attrs, 'ram_mb')::varchar AS double) AS ram
    FROM distinct_events
)
GROUP BY host
