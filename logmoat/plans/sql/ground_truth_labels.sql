SELECT request_id, ip, ts, window_id,
    if(window_id IS NULL, 'benign', coalesce(attack_type, 'attack')) AS ground_truth
FROM clean_requests
LEFT JOIN attack_windows ON ip = attacker_ip AND ts BETWEEN start_ts AND end_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_id DESC) = 1
