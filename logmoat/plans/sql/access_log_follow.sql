-- reading logged_requests as raw_requests
SELECT line_id, ip, ts, method, raw_url, decoded_url, path, status, ua, label, rule_ids,
    s.* EXCLUDE (request_id), f.* EXCLUDE (request_id)
FROM normalized_requests
JOIN signature_labels USING (request_id)
JOIN url_shape_features s USING (request_id)
JOIN request_flags f USING (request_id)
