-- JSON lines with a readable status. Members that count as missing are left out of the map.
SELECT line_id, log_file,
    coalesce(m['ip'], m['client_ip'], '127.0.0.1') AS ip,
    coalesce(m['user'], '-') AS remote_user,
    coalesce(try_strptime(moment, '%d/%b/%Y:%H:%M:%S %z'),
        try_cast(regexp_extract(moment, '^\d{4}-.*T.*(Z|[+-]\d\d:?\d\d)$') AS timestamptz)) AS ts,
    upper(coalesce(m['method'], 'GET')) AS method,
    coalesce(m['url'], m['uri'], m['path'], '/') AS url,
    coalesce(m['proto'], 'HTTP/1.1') AS proto,
    try_cast(regexp_extract(coalesce(m['status'], '200'), '^-?\d+$') AS int) AS status,
    coalesce(try_cast(regexp_extract(m['bytes'], '^[+-]?\d+$') AS bigint), 0) AS bytes,
    coalesce(m['referrer'], '-') AS referrer,
    coalesce(m['ua'], m['user_agent'], 'Mozilla/5.0') AS ua
FROM (
    SELECT line_id, log_file,
        map_from_entries([(name, json_extract_string(document, '/' || name))
            FOR name IN json_keys(document)
            IF json_extract(document, '/' || name)::varchar
                NOT IN ('null', '""', '0', '0.0', '-0.0', 'false')]) AS m,
        coalesce(m['ts'], m['timestamp']) AS moment
    FROM (SELECT *, try_cast(text AS json) AS document FROM content_lines)
    WHERE json_type(document) = 'OBJECT'
)
WHERE status IS NOT NULL
