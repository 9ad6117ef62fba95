-- Clean requests with their final label.
SELECT * REPLACE (
    if(in_burst, 'brute_force', label) AS label,
    if(in_burst, list_append(rule_ids, 'BEH-AUTH-BF'), rule_ids) AS rule_ids
)
FROM (
    SELECT *, is_auth_post AND ts IS NOT NULL AND count(*) FILTER (is_auth_post) OVER (
        PARTITION BY log_file, ip, floor(epoch(ts) / 60)) >= 5 AS in_burst
    FROM clean_requests JOIN signature_labels USING (request_id)
)
