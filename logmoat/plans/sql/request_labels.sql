SELECT request_id, ip, ts, label, rule_ids FROM labelled_requests
