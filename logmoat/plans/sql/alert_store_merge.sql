-- reading endpoint_hits as alert_hits
SELECT
    CASE WHEN opener IS NULL THEN 'kept' WHEN alert_id IS NULL THEN 'inserted' ELSE 'continued' END
        AS outcome,
    coalesce(alert_id, opener) AS ref_id,
    coalesce(s.host, n.host) AS host,
    coalesce(s.rule_id, n.rule_id) AS rule_id,
    coalesce(s.target, n.target) AS target,
    greatest(s.ts, last_ts) AS ts,
    coalesce(s.hit_count, 0) + coalesce(n.hit_count, 0) AS hit_count,
    coalesce(s.score, n.score) AS score,
    coalesce(s.severity, n.severity) AS severity,
    coalesce(s.status, 'open') AS status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY host, rule_id, target ORDER BY ts DESC, alert_id DESC) = 1 AS is_latest
    FROM stored_alerts
) s
FULL JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY host, rule_id, target ORDER BY first_ts) = 1 AS is_earliest
    FROM folded_alerts
) n ON s.host = n.host AND s.rule_id = n.rule_id AND s.target = n.target
    AND is_latest AND is_earliest AND epoch_us(first_ts) - epoch_us(s.ts) <= 600000000
