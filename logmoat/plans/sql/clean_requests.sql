-- Of equal requests within a log, the one with the lowest id.
SELECT *, method = 'POST' AND regexp_matches(path, 'login|signin|auth|session') AS is_auth_post
FROM normalized_requests
QUALIFY request_id = min(request_id) OVER (
    PARTITION BY log_file, ip, remote_user, ts, method, url, proto, status, bytes, referrer, ua)
