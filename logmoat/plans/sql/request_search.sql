SELECT request_id, ip, ts, method, decoded_url, status, label,
    list_filter([
        if(label <> 'benign', 'attacks', NULL),
        if(label = 'sqli', 'sqli', NULL),
        if(label = 'xss', 'xss', NULL),
        if(label = 'path_traversal', 'traversal', NULL),
        if(status >= 400, 'errors', NULL)
    ], lambda preset: preset IS NOT NULL) AS presets
FROM labelled_requests
WHERE contains(lower(concat_ws(' ', ip, method, raw_url, decoded_url)), 'shop')
