-- reading logged_requests as raw_requests
SELECT line_id, r.ip, remote_user, r.ts, method, raw_url, decoded_url, path, query, proto,
    encoding_depth, status, bytes, referrer, ua, label, rule_ids,
    s.* EXCLUDE (request_id), f.* EXCLUDE (request_id), w.* EXCLUDE (request_id, ip, ts)
FROM labelled_requests r
JOIN url_shape_features s USING (request_id)
JOIN request_flags f USING (request_id)
JOIN client_window_features w USING (request_id)
