SELECT request_id, coalesce(hits[1].label, 'benign') AS label, [hit.id FOR hit IN hits] AS rule_ids
FROM (
    SELECT request_id, list_filter([
        {id: 'WEB-CMD-001', label: 'cmd_injection', fires: regexp_matches(decoded_url,
            '(?i);\s*(cat|ls|dir|whoami|net\s+user)|\|\s*whoami|&&\s*id|`.*?`|\$\((cat|whoami|id).*?\)|/bin/sh|/bin/bash')},
        {id: 'WEB-SQLI-001', label: 'sqli', fires: regexp_matches(decoded_url,
            '(?i)\bunion\b.+?\bselect\b|''\s*or\s*1\s*=\s*1|information_schema|sleep\(\d+\)|benchmark\(|xp_cmdshell|--|/\*')},
        {id: 'WEB-TRAV-001', label: 'path_traversal', fires: regexp_matches(decoded_url,
            '(?i)\.\./|\.\.\\|%2e%2e|/etc/passwd|win\.ini|boot\.ini')},
        {id: 'WEB-XSS-001', label: 'xss', fires: regexp_matches(decoded_url,
            '(?i)<script.*?>|javascript:|onerror\s*=|onload\s*=|alert\(|document\.cookie|<svg/onload')},
        {id: 'WEB-PROBE-001', label: 'sensitive_probe', fires: regexp_matches(decoded_url,
            '(?i)/\.env|/\.git/|/wp-config\.php|/phpmyadmin|/server-status|backup\.(zip|tar|sql|gz)|web\.config')},
        {id: 'WEB-SCAN-UA-001', label: 'scanner', fires: regexp_matches(ua,
            '(?i)sqlmap|nikto|nmap|gobuster|dirbuster|wpscan|masscan|hydra|acunetix|nessus')}
    ], lambda signature: signature.fires) AS hits
    FROM normalized_requests
)
