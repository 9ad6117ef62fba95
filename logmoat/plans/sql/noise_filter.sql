SELECT request_id, ip, ts, url, ua
FROM web_requests JOIN client_addresses USING (ip)
WHERE NOT is_internal AND NOT regexp_matches(coalesce(ua, ''), '(?i)googlebot|bingbot|duckduckbot')
