SELECT rule_no, r.rule_id, coalesce(nullif(name, ''), r.rule_id) AS display_name, mitre,
    count(request_id) AS hits, count(*) FILTER (place = 1) AS deciding_hits,
    count(DISTINCT ip) AS clients, min(ts) AS first_hit, max(ts) AS last_hit
FROM site_rules r LEFT JOIN site_rule_matches USING (rule_no)
GROUP BY ALL
