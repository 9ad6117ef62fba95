SELECT (row_number() OVER (ORDER BY score DESC, ts NULLS LAST, request_id))::int AS place,
    request_id, ts, ip, method, url, status, label, score, severity, ml_prob, anomaly
FROM threat_score_fusion JOIN labelled_requests USING (request_id)
QUALIFY place <= 250
