SELECT
    (SELECT count(*) FROM distinct_events WHERE action <> 'heartbeat') AS total_events,
    (SELECT count(DISTINCT host) FROM agent_events) AS total_hosts,
    (SELECT count(*) FROM alert_feedback_merge WHERE status = 'open') AS open_alerts,
    (SELECT count(*) FROM stored_alerts WHERE severity = 'CRITICAL') AS critical_alerts
