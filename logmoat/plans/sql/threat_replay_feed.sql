-- reading uploaded_requests as raw_requests
SELECT line_id, log_file,
    ceil(row_number() OVER (PARTITION BY log_file ORDER BY line_id) / 2000)::int AS batch_no,
    ip, method, raw_url, decoded_url, status, ua, rule_ids, label
FROM labelled_requests
WHERE label <> 'benign'
