-- Every pair of a clean request and a site rule that matches it.
SELECT request_id, ip, ts, rule_no, rule_id, label, coalesce(severity, 0) AS severity,
    row_number() OVER (PARTITION BY request_id ORDER BY coalesce(severity, 0) DESC, rule_no) AS place
FROM clean_requests
JOIN site_rules ON try(regexp_matches(
    CASE coalesce(target, 'decoded_url')
        WHEN 'decoded_url' THEN decoded_url
        WHEN 'raw_url' THEN raw_url
        WHEN 'path' THEN path
        WHEN 'query' THEN query
        WHEN 'method' THEN method
        WHEN 'referrer' THEN coalesce(referrer, '')
        WHEN 'ua' THEN ua
    END, regex))
