-- Endpoint events that deserve an alert.
SELECT event_id AS hit, s.host, rule_ids[1] AS rule_id,
    coalesce(nullif(e.target, ''), s.action) AS target, s.ts, score, severity
FROM endpoint_event_scores s JOIN distinct_events e USING (event_id)
WHERE len(rule_ids) > 0 AND score >= 40 AND s.ts IS NOT NULL
