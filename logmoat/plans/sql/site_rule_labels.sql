SELECT request_id,
    coalesce(arg_min(label, place), 'benign') AS label,
    coalesce(arg_min(severity, place), 0) AS severity,
    coalesce(list(rule_id ORDER BY place) FILTER (rule_id IS NOT NULL), []) AS rule_ids
FROM clean_requests LEFT JOIN site_rule_matches USING (request_id)
GROUP BY request_id
