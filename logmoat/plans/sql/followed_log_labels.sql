-- reading logged_requests as raw_requests
-- Every parsed line, repeats too, with the final label of the request that it logs.
SELECT line.line_id, ts, 'web-server' AS host, ip AS actor, method || ' ' || line.path AS action,
    url AS target, label, rule_ids[1] AS rule_id
FROM normalized_requests line
JOIN (
    SELECT (ip, remote_user, ts, method, url, proto, status, bytes, referrer, ua) AS fields,
        label, rule_ids
    FROM labelled_requests
) ON fields IS NOT DISTINCT FROM (ip, remote_user, ts, method, url, proto, status, bytes, referrer, ua)
