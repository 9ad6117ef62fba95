SELECT alert_id, (row_number() OVER (ORDER BY alert_id DESC))::int AS place,
    ts, host, rule_id, severity, score, hit_count, reasons, evidence_actor
FROM explained_alerts
WHERE severity IN ('CRITICAL', 'HIGH', 'MEDIUM')
    AND alert_id IN (SELECT alert_id FROM alert_feedback_merge WHERE status = 'open')
QUALIFY place <= 100
