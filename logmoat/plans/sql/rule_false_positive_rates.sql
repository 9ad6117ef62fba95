SELECT m.rule_id, count(*) AS alerts, sum(hit_count)::bigint AS hits,
    count(*) FILTER (m.status = 'open') AS open_alerts,
    count(*) FILTER (m.status = 'acknowledged') AS acknowledged,
    count(*) FILTER (m.status = 'false_positive') AS false_positives,
    alerts - open_alerts - acknowledged - false_positives AS other_status,
    false_positives / nullif(false_positives + acknowledged, 0) AS false_positive_rate
FROM alert_feedback_merge m JOIN stored_alerts USING (alert_id)
GROUP BY m.rule_id
