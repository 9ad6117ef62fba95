-- Requests that deserve an alert.
SELECT request_id AS hit, 'web-server' AS host, rule_ids[1] AS rule_id, ip AS target,
    ts, score, severity
FROM threat_score_fusion JOIN clean_requests USING (request_id)
WHERE len(rule_ids) > 0 AND score >= 60 AND ts IS NOT NULL
