SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY origin, place))::int AS hit_no,
    ip, ts, origin, rule_id, label, owasp,
    coalesce(nullif(mitre, ''), MAP {
        'sqli': 'T1190', 'xss': 'T1059.007', 'path_traversal': 'T1083', 'brute_force': 'T1110.001',
        'cmd_injection': 'T1059', 'scanner': 'T1595', 'sensitive_probe': 'T1595'
    }[label], 'T1000') AS mitre
FROM (
    SELECT request_id, ip, ts, 'builtin' AS origin, list_position(rule_ids, rule_id) AS place,
        rule_id, codes.label, owasp, mitre
    FROM labelled_requests
    JOIN (VALUES
        ('WEB-CMD-001', 'cmd_injection', 'A03:2021-Injection', 'T1059'),
        ('WEB-SQLI-001', 'sqli', 'A03:2021-Injection', 'T1190'),
        ('WEB-TRAV-001', 'path_traversal', 'A01:2021-Broken Access Control', 'T1083'),
        ('WEB-XSS-001', 'xss', 'A03:2021-Injection', 'T1189'),
        ('WEB-PROBE-001', 'sensitive_probe', 'A05:2021-Security Misconfiguration', 'T1595'),
        ('WEB-SCAN-UA-001', 'scanner', 'A07:2021-Identification and Authentication Failures', 'T1595'),
        ('BEH-AUTH-BF', 'brute_force', NULL, NULL)
    ) codes(rule_id, label, owasp, mitre) ON list_contains(rule_ids, rule_id)
    UNION ALL
    SELECT request_id, ip, ts, 'site', place, hit.rule_id, hit.label, NULL, mitre
    FROM site_rule_matches hit JOIN site_rules USING (rule_no)
)
