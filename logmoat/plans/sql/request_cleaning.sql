SELECT request_id, ip, remote_user, ts, method, raw_url, decoded_url, encoding_depth, path, query,
    proto, status, bytes, referrer, ua
FROM clean_requests
