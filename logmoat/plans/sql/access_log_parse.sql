SELECT line_id, log_file, m.ip, m.remote_user,
    try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S %z') AS ts,
    m.method, m.url,
    if(m.has_proto = '', '-', m.proto) AS proto,
    m.status::int AS status,
    coalesce(try_cast(regexp_extract(m.bytes, '^[+-]?\d+$') AS bigint), 0) AS bytes,
    if(m.has_client = '', '-', m.referrer) AS referrer,
    if(m.has_client = '', '-', m.ua) AS ua
FROM (
    SELECT *, regexp_extract(text,
        '^(\S+)\s+\S+\s+(\S+)\s+\[([^\]]+)\]\s+"([A-Z]+)\s+(\S+)(\s+([^"]*))?"\s+(\d{3})\s+(\S+)(\s+"([^"]*)"\s+"([^"]*)")?',
        ['ip', 'remote_user', 'ts', 'method', 'url', 'has_proto', 'proto', 'status', 'bytes',
         'has_client', 'referrer', 'ua']) AS m
    FROM content_lines
)
WHERE m.ip <> ''
