WITH RECURSIVE urgent AS (
    SELECT *, epoch_us(ts) AS micros FROM explained_alerts
    WHERE score >= 80 OR severity IN ('CRITICAL', 'HIGH')
), sendings(sent_at) AS (
    SELECT min(micros) FROM urgent
    UNION ALL
    SELECT (SELECT min(micros) FROM urgent WHERE micros >= sent_at + 5000000)
    FROM sendings WHERE sent_at IS NOT NULL
)
SELECT alert_id, ts, host, rule_id, target, severity, score, reasons[:3] AS top_reasons,
    sent_at IS NOT NULL AND alert_id = min(alert_id) OVER (PARTITION BY ts) AS sent
FROM urgent LEFT JOIN sendings ON micros = sent_at
