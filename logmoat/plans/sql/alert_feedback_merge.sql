SELECT alert_id, host, rule_id, severity, a.status AS previous_status,
    coalesce(action, a.status) AS status,
    if(feedback_id IS NULL, NULL, coalesce(remark, '')) AS last_remark,
    f.ts AS updated_at,
    count(feedback_id) OVER (PARTITION BY alert_id) AS feedback_count
FROM stored_alerts a LEFT JOIN alert_feedback f USING (alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY f.ts DESC, feedback_id DESC) = 1
