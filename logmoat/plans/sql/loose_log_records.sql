-- Lines that hold an address, a quoted request and a status somewhere.
SELECT line_id, log_file, m.ip, '-' AS remote_user, NULL::timestamptz AS ts, m.method, m.url,
    'HTTP/1.1' AS proto, m.status::int AS status,
    coalesce(try_cast(regexp_extract(m.bytes, '^[+-]?\d+$') AS bigint), 0) AS bytes,
    '-' AS referrer, '-' AS ua
FROM (
    SELECT *, regexp_extract(text,
        '(\b(?:\d{1,3}\.){3}\d{1,3}\b|[a-fA-F0-9:]{3,})\s+.*?"([A-Z]{3,7})\s+(\S+)(?:\s+[A-Z0-9./]+)?"\s+(\d{3})(?:\s+(\S+))?',
        ['ip', 'method', 'url', 'status', 'bytes']) AS m
    FROM content_lines
)
WHERE m.ip <> ''
