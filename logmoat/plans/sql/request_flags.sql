SELECT request_id,
    regexp_matches(decoded_url,
        '(?i)\b(union|select|insert|update|delete|drop|information_schema|sleep|benchmark)\b'
    )::int AS has_sql_kw,
    regexp_matches(decoded_url, '(?i)<script|javascript:|onerror|onload|alert\(|<svg')::int
        AS has_script_tag,
    regexp_matches(decoded_url, '(?i)\.\./|\.\.\\|%2e%2e|/etc/passwd|win\.ini')::int AS has_traversal,
    regexp_matches(decoded_url, '(?i);\s*(cat|whoami|id|ls)|\|\s*whoami|&&\s*id|/bin/sh')::int
        AS has_cmd_kw,
    (method = 'POST')::int AS method_is_post,
    (method NOT IN ('GET', 'POST', 'HEAD'))::int AS is_rare_method,
    (status BETWEEN 400 AND 499)::int AS is_4xx,
    (status = 404)::int AS is_404,
    (status >= 500)::int AS is_5xx,
    CASE
        WHEN ua = 'EMPTY_UA' THEN 'empty'
        WHEN regexp_matches(ua,
            '(?i)sqlmap|nikto|nmap|curl|wget|python-requests|gobuster|hydra|dirbuster|masscan|wpscan'
        ) THEN 'tool'
        WHEN regexp_matches(ua, '(?i)bot|crawler|spider|slurp|bingpreview') THEN 'bot'
        ELSE 'browser'
    END AS ua_class
FROM normalized_requests
